-- Requested pending jobs whose URL has no usable stored page.
SELECT DISTINCT FingerPrint AS key, Url AS value
FROM jobs
WHERE Posting IS NULL
  AND FingerPrint IN (SELECT try(decode(key)) FROM posting_requests)
  AND Url NOT IN (SELECT url FROM posting_pages WHERE http_status = 200 AND html IS NOT NULL)
