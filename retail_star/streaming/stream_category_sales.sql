-- uses: unique_lines
SELECT time_bucket(INTERVAL 15 MINUTE, loaded_at) - steps_back * INTERVAL 15 MINUTE AS window_start, category,
       count(*) AS n_lines, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_amount), 0) AS revenue
FROM unique_lines LEFT JOIN products USING (product_id), range(4) steps(steps_back)
GROUP BY ALL
