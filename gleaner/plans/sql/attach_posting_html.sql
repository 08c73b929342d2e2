-- Each posting request with the chosen stored page at its URL.
WITH best AS (
    SELECT url, html FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM posting_pages WHERE http_status = 200 AND html IS NOT NULL) p
    WHERE rn = 1)
SELECT try(decode(r.key)) AS key, try(decode(r.value)) AS value, b.html AS Posting
FROM posting_requests r LEFT JOIN best b ON b.url = try(decode(r.value))
