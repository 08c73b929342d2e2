-- Next offset and message count per topic partition.
SELECT topic, "partition", max("offset") + 1 AS next_offset, count(*) AS messages
FROM (SELECT topic, "partition", "offset" FROM listing_messages
      UNION ALL SELECT topic, "partition", "offset" FROM posting_requests) t
GROUP BY topic, "partition"
