-- Each job as a listing-file line.
SELECT FingerPrint,
       '"' || JobTitle || '","' || Company || '","' || Location || '","' || Url || '","'
       || FingerPrint || '"' AS value
FROM jobs
