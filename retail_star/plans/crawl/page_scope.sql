SELECT DISTINCT crawl_id, feed, page, CASE WHEN feed = 'stores' THEN 0 ELSE list_pos END AS feed_pos, status
FROM landed_pages LEFT JOIN categories ON feed = category
WHERE page >= 0 AND page < CASE WHEN feed = 'stores' THEN 2 WHEN category IS NOT NULL THEN 5 END
