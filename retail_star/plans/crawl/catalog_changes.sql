-- uses: feed_endings, priced_records
WITH compared AS (
    SELECT crawl_id, feed AS category, site_id,
           lag(crawl_id) OVER (PARTITION BY site_id, feed ORDER BY started_at, crawl_id) AS previous_crawl_id
    FROM feed_endings JOIN crawls USING (crawl_id)
    WHERE reason = 'no_records'
    QUALIFY previous_crawl_id IS NOT NULL
), listed AS (
    SELECT crawl_id, category, product_id, price
    FROM priced_records
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_id, category, product_id ORDER BY page, pos) = 1
), earlier AS (
    SELECT c.*, product_id, price AS old_price, true AS was_listed
    FROM compared c JOIN listed l ON l.crawl_id = c.previous_crawl_id AND l.category = c.category
), later AS (
    SELECT c.*, product_id, price AS new_price, true AS is_listed FROM compared c JOIN listed USING (crawl_id, category)
)
SELECT crawl_id, category, product_id, site_id, previous_crawl_id,
       CASE WHEN was_listed IS NULL THEN 'added'
            WHEN is_listed IS NULL THEN 'removed'
            WHEN old_price > 0 AND new_price > 0 AND old_price != new_price THEN 'repriced' END AS change_type,
       old_price, new_price
FROM earlier FULL JOIN later USING (crawl_id, category, product_id, site_id, previous_crawl_id)
WHERE change_type IS NOT NULL
