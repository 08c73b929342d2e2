-- Each requested (key, url) with its chosen stored page or an error.
WITH best AS (
    SELECT url, html, fetched_at, fetch_id FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM posting_pages WHERE http_status = 200 AND html IS NOT NULL) p
    WHERE rn = 1),
pairs AS (SELECT DISTINCT try(decode(key)) AS key, try(decode(value)) AS url FROM posting_requests)
SELECT p.key, p.url, b.html, b.fetched_at,
       CASE WHEN b.html IS NOT NULL THEN NULL
            WHEN p.url IN (SELECT url FROM posting_pages) THEN 'failed'
            ELSE 'not_fetched' END AS error
FROM pairs p LEFT JOIN best b ON b.url = p.url
