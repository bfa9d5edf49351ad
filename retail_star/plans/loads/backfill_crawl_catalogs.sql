-- uses: products_per_crawl
SELECT crawl_id, product_id, site_id, started_at::DATE AS crawl_date, product_name, price, category
FROM products_per_crawl JOIN crawls USING (crawl_id)
