-- The request topic as a throttled stream delivers it: every message once.
SELECT * FROM posting_requests
