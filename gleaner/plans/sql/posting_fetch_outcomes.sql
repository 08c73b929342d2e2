-- Fetches and distinct URLs per UTC day and outcome.
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       CASE WHEN html IS NULL THEN 'no_response' ELSE CAST(http_status AS VARCHAR) END AS outcome,
       count(*) AS fetches, count(DISTINCT url) AS urls
FROM posting_pages GROUP BY 1, 2
