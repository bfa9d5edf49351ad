-- uses: unique_lines, products_per_crawl
WITH sold AS (
    SELECT product_id, last(price ORDER BY loaded_at, ticket_id, line_no) FILTER (price IS NOT NULL) AS last_price,
           count(*) AS n_lines, coalesce(sum(line_amount), 0) AS revenue
    FROM unique_lines
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
    GROUP BY product_id
)
SELECT product_id, product_name, coalesce(price, last_price, 0) AS price, category,
       CASE WHEN crawl_id IS NULL THEN 'sales' ELSE 'crawl' END AS source, n_lines, revenue
FROM sold LEFT JOIN products_per_crawl USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY crawl_id DESC) = 1
