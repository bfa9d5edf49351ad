-- uses: priced_records
SELECT crawl_id, category, page, pos, product_id, product_name, raw_price
FROM priced_records
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY crawl_id, list_pos, page, pos) = 1
