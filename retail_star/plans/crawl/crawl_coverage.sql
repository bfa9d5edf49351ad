-- uses: store_records
SELECT store_id, site_id,
       2 * 6371 * asin(sqrt(
           pow(sin(radians(c.lat - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - s.lon) / 2), 2))) AS distance_km,
       (SELECT count(DISTINCT crawl_id) FROM store_records r WHERE r.store_id = s.store_id) AS n_crawls
FROM stores s LEFT JOIN crawls c ON abs(c.lat) <= 90 AND abs(c.lon) <= 180 AND (c.lat != 0 OR c.lon != 0)
WHERE abs(s.lat) <= 90 AND abs(s.lon) <= 180 AND (s.lat != 0 OR s.lon != 0)
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY round(distance_km, 8), site_id) = 1
