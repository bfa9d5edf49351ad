-- uses: product_records
SELECT * FROM product_records WHERE product_id IS NOT NULL AND raw_price IS NOT NULL
