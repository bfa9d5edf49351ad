-- uses: headed_lines
WITH purchases AS (
    SELECT DISTINCT product_id, customer_id, sold_at::DATE AS sale_date
    FROM headed_lines
    WHERE product_id IS NOT NULL AND quantity > 0 AND customer_id IS NOT NULL AND sold_at IS NOT NULL
), gaps AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY product_id, customer_id ORDER BY sale_date) AS gap
    FROM purchases
)
SELECT product_id, count(DISTINCT customer_id) AS n_buyers,
       count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS n_repeat_buyers,
       count(gap) AS n_gaps, median(gap::DOUBLE) AS median_gap_days
FROM gaps
GROUP BY product_id
