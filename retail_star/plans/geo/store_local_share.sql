-- uses: store_distances, headed_lines
WITH earned AS (
    SELECT store_id AS neighbor_id, sum(line_amount) AS amount FROM headed_lines GROUP BY store_id
)
SELECT store_id, count(*) - 1 AS n_rivals,
       coalesce(sum(amount) FILTER (neighbor_id = store_id), 0) AS revenue,
       coalesce(sum(amount) FILTER (neighbor_id != store_id), 0) AS rival_revenue,
       CASE WHEN sum(amount) > 0 THEN revenue::DOUBLE / sum(amount)::DOUBLE END AS local_share
FROM store_distances LEFT JOIN earned USING (neighbor_id)
WHERE distance_km <= 1
GROUP BY store_id
