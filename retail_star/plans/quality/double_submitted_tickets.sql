-- uses: headed_lines
WITH baskets AS (
    SELECT ticket_id, customer_id, store_id, sold_at, coalesce(sum(line_amount), 0) AS total_paid,
           list_sort(list(json_array(product_id, quantity)::VARCHAR)) AS basket
    FROM headed_lines
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY ALL
)
SELECT ticket_id, lag(ticket_id) OVER alike AS previous_ticket_id, customer_id, store_id, sold_at, total_paid
FROM baskets
WINDOW alike AS (PARTITION BY customer_id, store_id, basket ORDER BY sold_at, ticket_id)
QUALIFY sold_at <= lag(sold_at) OVER alike + INTERVAL 10 MINUTE
