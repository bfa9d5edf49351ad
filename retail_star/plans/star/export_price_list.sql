SELECT nullif(product_id, '') AS product_id, nullif(product_name, '') AS product_name, price,
       nullif(category, '') AS category
FROM products
