-- Every saved search expanded to its result-page URLs, offsets 0 to 890.
SELECT search_id, CAST(page_start AS INTEGER) AS page_start,
       url || '&start=' || CAST(page_start AS VARCHAR) AS url
FROM searches, range(0, 900, 10) r(page_start)
