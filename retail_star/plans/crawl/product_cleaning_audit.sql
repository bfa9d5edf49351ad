-- uses: priced_records
SELECT crawl_id, category, page, pos, product_id, price,
       CASE WHEN product_id IS NULL THEN 'no_id'
            WHEN row_number() OVER (PARTITION BY product_id ORDER BY crawl_id, list_pos, page, pos) > 1 THEN 'duplicate'
            WHEN raw_price IS NULL THEN 'no_price'
            WHEN number IS NULL THEN 'zeroed'
            ELSE 'kept' END AS fate
FROM priced_records
