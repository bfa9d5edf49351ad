-- uses: unique_tickets
WITH flagged AS (
    SELECT *,
           sold_at > lag(sold_at) OVER (PARTITION BY customer_id ORDER BY sold_at) + INTERVAL 30 MINUTE AS after_pause
    FROM unique_tickets
    WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY sold_at) AS session_no FROM flagged
)
SELECT customer_id, min(sold_at) AS session_start, max(sold_at) AS session_end,
       count(*) AS n_tickets, count(DISTINCT store_id) AS n_stores
FROM numbered
GROUP BY customer_id, session_no
