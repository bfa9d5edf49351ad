-- uses: priced_records
SELECT crawl_id, category, page, pos, product_id, product_name, raw_price FROM priced_records
