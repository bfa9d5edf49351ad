-- uses: usable_elements, page_cutoff
SELECT crawl_id, page, pos,
       element ->> '$.data.id' AS store_id,
       element ->> '$.data.title' AS store_name,
       try_cast(regexp_extract(element ->> '$.data.lat', number, 1) AS DOUBLE) AS lat,
       try_cast(regexp_extract(element ->> '$.data.long', number, 1) AS DOUBLE) AS lon,
       element ->> '$.data.vendor_type' AS vendor_type
FROM (SELECT *, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$' AS number FROM usable_elements)
JOIN page_cutoff USING (crawl_id, feed, page)
WHERE feed = 'stores'
