-- uses: store_records
WITH incoming AS (
    SELECT store_id, store_name, lat, lon, vendor_type
    FROM store_records
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY crawl_id DESC, page, pos) = 1
)
SELECT *,
       CASE WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'inserted'
            WHEN store_id IN (SELECT store_id FROM (FROM incoming INTERSECT FROM stores)) THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM incoming
UNION ALL
SELECT *, 'unseen' FROM stores ANTI JOIN incoming USING (store_id)
