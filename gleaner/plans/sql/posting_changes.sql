-- Successful fetches whose content differs from the previous successful fetch of the URL.
SELECT url, fetch_id, fetched_at, prev_fetch_id, content_hash, prev_content_hash FROM (
    SELECT url, fetch_id, fetched_at, sha256(html) AS content_hash,
           lag(fetch_id) OVER w AS prev_fetch_id, lag(sha256(html)) OVER w AS prev_content_hash
    FROM posting_pages WHERE http_status = 200 AND html IS NOT NULL
    WINDOW w AS (PARTITION BY url ORDER BY fetched_at, fetch_id)) c
WHERE prev_fetch_id IS NOT NULL AND content_hash <> prev_content_hash
