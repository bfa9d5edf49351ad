SELECT 'stores' AS dimension_name, store_id AS natural_id, row_number() OVER (ORDER BY store_id) - 1 AS idx FROM stores
UNION ALL
SELECT 'products', product_id, row_number() OVER (ORDER BY product_id) - 1 FROM products
