-- uses: store_records, products_per_crawl
SELECT crawl_id,
       (SELECT count(*) FROM (SELECT DISTINCT store_id FROM store_records s WHERE s.crawl_id = c.crawl_id)) AS n_stores,
       (SELECT count(*) FROM products_per_crawl p WHERE p.crawl_id = c.crawl_id) AS n_products,
       CASE WHEN crawl_id NOT IN (SELECT crawl_id FROM store_records) THEN 'no_stores'
            WHEN crawl_id NOT IN (SELECT crawl_id FROM products_per_crawl) THEN 'no_products'
            ELSE 'passed' END AS outcome
FROM crawls c
