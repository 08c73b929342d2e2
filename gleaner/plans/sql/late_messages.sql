-- Messages stamped earlier than a message with a lower offset in their partition.
SELECT topic, "partition", "offset", "timestamp",
       epoch_us(prior_max) - epoch_us("timestamp") AS lateness_us
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM listing_messages) m
WHERE "timestamp" < prior_max
