-- One-row summary of the jobs table.
SELECT count(*) AS "rows",
       count(*) FILTER (WHERE Posting IS NULL) AS pending,
       count(*) FILTER (WHERE Posting IS NOT NULL) AS enriched,
       count(*) FILTER (WHERE Posting = '') AS empty_postings,
       count(*) FILTER (WHERE JobTitle = '' OR Company = '' OR Location = '' OR Url = ''
                        OR FingerPrint = '') AS junk,
       (SELECT count(*) FROM (SELECT FingerPrint FROM jobs GROUP BY FingerPrint
                              HAVING count(*) > 1) d) AS duplicate_keys,
       count(DISTINCT Company) AS distinct_companies
FROM jobs
