-- The jobs table's listings as a stream: every listing once.
SELECT JobTitle, Company, Location, Url, FingerPrint FROM jobs
