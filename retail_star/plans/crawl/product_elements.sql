-- The usable elements of the category feeds, reached or not. "number" is null where the price is no number.
-- uses: usable_elements
SELECT crawl_id, category, list_pos, page, pos, fetched_at,
       element ->> '$.id' AS product_id,
       element ->> '$.title' AS product_name,
       element ->> '$.price' AS raw_price,
       try_cast(regexp_extract(raw_price, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
                AS DECIMAL(18,2)) AS number,
       CASE WHEN raw_price IS NOT NULL THEN coalesce(number, 0) END AS price
FROM usable_elements JOIN categories ON feed = category
