-- The listing topic's messages decoded as text, from the earliest offset.
SELECT topic, "partition", "offset", "timestamp", try(decode(key)) AS key,
       try(decode(value)) AS value,
       (key IS NOT NULL AND try(decode(key)) IS NULL)
       OR (value IS NOT NULL AND try(decode(value)) IS NULL) AS invalid_utf8
FROM listing_messages
