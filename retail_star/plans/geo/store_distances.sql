-- The haversine distance between every two located stores, and from each to itself.
WITH located AS (
    SELECT * FROM stores WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0)
)
SELECT a.store_id, b.store_id AS neighbor_id,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
FROM located a, located b
