-- uses: store_distances
WITH RECURSIVE hops AS (
    SELECT store_id, neighbor_id FROM store_distances WHERE distance_km <= 0.5
), reachable AS (
    SELECT store_id, neighbor_id FROM hops
    UNION
    SELECT r.store_id, h.neighbor_id FROM reachable r JOIN hops h ON r.neighbor_id = h.store_id
)
SELECT store_id, min(neighbor_id) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY store_id
