-- The jobs table with the raw stored page of each requested job as its posting.
WITH best AS (
    SELECT url, html, fetched_at, fetch_id FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM posting_pages WHERE http_status = 200 AND html IS NOT NULL) p
    WHERE rn = 1),
updates AS (
    SELECT key, html FROM (
        SELECT try(decode(r.key)) AS key, b.html,
               row_number() OVER (PARTITION BY try(decode(r.key))
                                  ORDER BY r."offset" DESC, r."partition" DESC) AS rn
        FROM posting_requests r JOIN best b ON b.url = try(decode(r.value))) u
    WHERE rn = 1)
SELECT j.JobTitle, j.Company, j.Location, j.Url, j.FingerPrint,
       CASE WHEN u.key IS NOT NULL THEN u.html ELSE j.Posting END AS Posting,
       CASE WHEN u.key IS NOT NULL THEN sha256(u.html) ELSE j.PostingFingerPrint END
           AS PostingFingerPrint
FROM jobs j LEFT JOIN updates u ON u.key = j.FingerPrint
