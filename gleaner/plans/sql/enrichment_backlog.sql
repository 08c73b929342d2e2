-- The enrichment backlog per request day.
WITH reqs AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, try(decode(key)) AS key
    FROM posting_requests),
good AS (SELECT DISTINCT url FROM posting_pages WHERE http_status = 200 AND html IS NOT NULL),
state AS (
    SELECT j.FingerPrint AS key, j.Posting IS NULL AS pending,
           j.Posting IS NULL AND j.Url IN (SELECT url FROM good) AS fetchable
    FROM jobs j),
day_keys AS (SELECT DISTINCT day, key FROM reqs)
SELECT d.day, (SELECT count(*) FROM reqs r WHERE r.day = d.day) AS requests,
       count(*) AS distinct_keys, count(s.key) AS known,
       count(*) FILTER (WHERE s.pending) AS pending,
       count(*) FILTER (WHERE s.fetchable) AS fetchable
FROM day_keys d LEFT JOIN state s ON s.key = d.key
GROUP BY d.day
