-- uses: store_records
SELECT * FROM store_records QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY crawl_id, page, pos) = 1
