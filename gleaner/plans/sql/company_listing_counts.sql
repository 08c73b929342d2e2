-- Listings, pending and enriched, per company.
SELECT Company, count(*) AS listings,
       count(*) FILTER (WHERE Posting IS NULL) AS pending,
       count(*) FILTER (WHERE Posting IS NOT NULL) AS enriched
FROM jobs GROUP BY Company
