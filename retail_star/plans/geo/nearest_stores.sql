-- uses: store_distances
SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY round(distance_km, 8), neighbor_id))::INT AS rank_no,
       neighbor_id, distance_km
FROM store_distances
WHERE neighbor_id != store_id
QUALIFY rank_no <= 3
