-- Result pages up to each crawl's deepest stored page without stored html.
WITH crawls AS (
    SELECT crawl_id, max(page_start) AS depth, min(search_id) AS search_id
    FROM search_pages GROUP BY crawl_id),
expected AS (
    SELECT c.crawl_id, c.search_id, CAST(r.page_start AS INTEGER) AS page_start
    FROM crawls c, range(0, 900, 10) r(page_start) WHERE r.page_start <= c.depth),
stored AS (SELECT DISTINCT crawl_id, page_start FROM search_pages WHERE html IS NOT NULL)
SELECT e.crawl_id, e.page_start, s.url || '&start=' || CAST(e.page_start AS VARCHAR) AS url
FROM expected e JOIN searches s ON s.search_id = e.search_id
WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE t.crawl_id = e.crawl_id AND t.page_start = e.page_start)
