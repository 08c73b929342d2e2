-- The five listing fields of every message.
SELECT "partition", "offset",
       regexp_extract(txt, '"([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)"', 1) AS JobTitle,
       regexp_extract(txt, '"([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)"', 2) AS Company,
       regexp_extract(txt, '"([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)"', 3) AS Location,
       regexp_extract(txt, '"([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)"', 4) AS Url,
       regexp_extract(txt, '"([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)"', 5) AS FingerPrint
FROM (SELECT *, try(decode(value)) AS txt FROM listing_messages) m
