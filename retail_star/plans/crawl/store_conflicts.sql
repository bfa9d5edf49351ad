-- uses: store_records
SELECT store_id, count(*) AS n_records, count(DISTINCT store_name) AS n_names, count(DISTINCT vendor_type) AS n_types,
       count(DISTINCT (lat, lon)) FILTER (lat IS NOT NULL AND lon IS NOT NULL) AS n_places,
       min(crawl_id) AS first_crawl_id, max(crawl_id) AS last_crawl_id
FROM store_records
WHERE store_id IS NOT NULL
GROUP BY store_id
HAVING n_names > 1 OR n_types > 1 OR n_places > 1
