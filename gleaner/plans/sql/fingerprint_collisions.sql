-- Fingerprints that stand for more than one field tuple.
WITH accepted AS (
    SELECT topic, "partition", "offset", "timestamp",
           regexp_extract(txt, '"([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)"', 1) AS JobTitle,
           regexp_extract(txt, '"([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)"', 2) AS Company,
           regexp_extract(txt, '"([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)"', 3) AS Location,
           regexp_extract(txt, '"([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)"', 4) AS Url,
           regexp_extract(txt, '"([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)"', 5) AS FingerPrint
    FROM (SELECT *, try(decode(value)) AS txt FROM listing_messages) m
    WHERE txt IS NOT NULL AND regexp_matches(txt, '"([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)"')
),
tuples AS (
    SELECT FingerPrint, JobTitle, Company, Location, Url FROM accepted
    UNION
    SELECT FingerPrint, JobTitle, Company, Location, Url FROM jobs WHERE FingerPrint <> '')
SELECT t.FingerPrint, t.tuples,
       (SELECT count(*) FROM accepted a WHERE a.FingerPrint = t.FingerPrint) AS messages
FROM (SELECT FingerPrint, count(*) AS tuples FROM tuples GROUP BY FingerPrint
      HAVING count(*) > 1) t
