-- The product dimension of each crawl alone.
-- uses: priced_records
SELECT crawl_id, product_id, product_name, price, category
FROM priced_records
QUALIFY row_number() OVER (PARTITION BY crawl_id, product_id ORDER BY list_pos, page, pos) = 1
    AND product_id IS NOT NULL AND price IS NOT NULL
