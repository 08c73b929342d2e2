-- Jobs whose posting page answered 410 at its latest fetch.
WITH latest AS (
    SELECT url, fetched_at, http_status FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM posting_pages) p WHERE rn = 1)
SELECT j.FingerPrint, j.Url, l.fetched_at AS expired_at, j.Posting IS NOT NULL AS enriched
FROM jobs j JOIN latest l ON l.url = j.Url WHERE l.http_status = 410
