-- The listing topic as a stream delivers it: every message once.
SELECT * FROM listing_messages
