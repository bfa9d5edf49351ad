-- uses: products_per_crawl
WITH incoming AS (
    SELECT product_id, product_name, price, category
    FROM products_per_crawl
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY crawl_id DESC) = 1
)
SELECT i.*, p.price AS previous_price,
       CASE WHEN p.product_id IS NULL THEN 'inserted'
            WHEN i.product_id IN (SELECT product_id FROM (FROM incoming INTERSECT FROM products)) THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM incoming i LEFT JOIN products p ON i.product_id = p.product_id
UNION ALL
SELECT *, price, 'unseen' FROM products ANTI JOIN incoming USING (product_id)
