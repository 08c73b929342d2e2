-- Listing messages that ingest rejects, with the reason.
SELECT topic, "partition", "offset", "timestamp", value, reason FROM (
    SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                   WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
                   WHEN NOT regexp_matches(decode(value), '"([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)","([^\n\r\x{85}\x{2028}\x{2029}]+?)"') THEN 'no_record'
              END AS reason
    FROM listing_messages) m
WHERE reason IS NOT NULL
