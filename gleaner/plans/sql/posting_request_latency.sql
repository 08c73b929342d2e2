-- Per request message, the first successful fetch of its URL at or after the request.
WITH reqs AS (
    SELECT topic, "partition", "offset", try(decode(key)) AS key, try(decode(value)) AS url,
           "timestamp" AS requested_at
    FROM posting_requests),
fetches AS (
    SELECT url, fetched_at, fetch_id FROM posting_pages
    WHERE http_status = 200 AND html IS NOT NULL),
firsts AS (
    SELECT r.topic, r."partition", r."offset", min(f.fetched_at) AS fetched_at
    FROM reqs r JOIN fetches f ON f.url = r.url AND f.fetched_at >= r.requested_at
    GROUP BY 1, 2, 3)
SELECT r.topic, r."partition", r."offset", r.key, r.url, r.requested_at,
       (SELECT min(f.fetch_id) FROM fetches f
        WHERE f.url = r.url AND f.fetched_at = x.fetched_at) AS fetch_id,
       x.fetched_at,
       epoch_us(x.fetched_at) - epoch_us(r.requested_at) AS latency_us
FROM reqs r
LEFT JOIN firsts x ON x.topic = r.topic AND x."partition" = r."partition" AND x."offset" = r."offset"
