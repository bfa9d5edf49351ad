-- For every feed that a crawl should have, the first page that is missing or not sound, and why.
-- uses: page_status
SELECT crawl_id, feed, page::INT AS resume_page, coalesce(label, 'missing') AS reason
FROM (
    SELECT crawl_id, feed, unnest(range((SELECT count(DISTINCT page) + 1 FROM landed_pages))) AS page
    FROM crawls, (SELECT 'stores' AS feed UNION SELECT category FROM categories)
) LEFT JOIN page_status USING (crawl_id, feed, page)
WHERE label IS DISTINCT FROM 'ok'
QUALIFY row_number() OVER (PARTITION BY crawl_id, feed ORDER BY page) = 1
