-- uses: products_per_crawl
SELECT product_id, started_at, crawl_id, price FROM products_per_crawl JOIN crawls USING (crawl_id) WHERE price > 0
