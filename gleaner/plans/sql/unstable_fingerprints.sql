-- Job keys that carry more than one fingerprint.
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
pairs AS (
    SELECT FingerPrint, Url FROM jobs WHERE FingerPrint <> ''
    UNION
    SELECT FingerPrint, Url FROM accepted),
keyed AS (SELECT FingerPrint, Url, CASE WHEN regexp_matches(Url, '^[^?#]*\?(?:[^&#]*&)*?jk=([^&#]*)')
                AND regexp_extract(Url, '^[^?#]*\?(?:[^&#]*&)*?jk=([^&#]*)', 1) <> ''
              THEN regexp_extract(Url, '^[^?#]*\?(?:[^&#]*&)*?jk=([^&#]*)', 1)
              WHEN regexp_extract(Url, '^[^?#]*/[^/?#]*-([0-9a-f]{16})(?:[?#].*)?$', 1) <> ''
              THEN regexp_extract(Url, '^[^?#]*/[^/?#]*-([0-9a-f]{16})(?:[?#].*)?$', 1)
         END AS job_key FROM pairs)
SELECT job_key, count(DISTINCT FingerPrint) AS fingerprints, count(DISTINCT Url) AS urls
FROM keyed WHERE job_key IS NOT NULL GROUP BY job_key HAVING count(DISTINCT FingerPrint) > 1
