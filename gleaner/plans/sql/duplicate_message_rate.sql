-- Repetition of message values per UTC day.
WITH per_value AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, value, count(*) AS n
    FROM listing_messages WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT day, sum(n) AS messages, count(*) AS distinct_values, max(n) AS top_value_count,
       1 - count(*) / sum(n) AS repeat_share
FROM per_value GROUP BY day
