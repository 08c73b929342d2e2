-- Posting-request messages as (key, value) text.
SELECT try(decode(key)) AS key, try(decode(value)) AS value FROM posting_requests
