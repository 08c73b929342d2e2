-- The 20 companies with the most accepted listing messages (exact counts; ties by name).
SELECT Company, count(*) AS est_messages
FROM (SELECT regexp_extract(txt, '"([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)"', 2) AS Company
      FROM (SELECT try(decode(value)) AS txt FROM listing_messages) m
      WHERE txt IS NOT NULL AND regexp_matches(txt, '"([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)"')) a
GROUP BY Company
ORDER BY est_messages DESC, Company
LIMIT 20
