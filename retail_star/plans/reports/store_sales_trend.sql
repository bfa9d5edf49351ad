-- uses: unique_tickets, ticket_totals
WITH sales AS (
    SELECT store_id, sold_at::DATE AS sale_date, ticket_id, total_paid
    FROM unique_tickets LEFT JOIN ticket_totals USING (ticket_id)
    WHERE store_id IS NOT NULL AND sold_at IS NOT NULL
), calendar AS (
    SELECT store_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sales
    GROUP BY store_id
), daily AS (
    SELECT store_id, sale_date, count(ticket_id) AS n_tickets, coalesce(sum(total_paid), 0) AS revenue
    FROM calendar LEFT JOIN sales USING (store_id, sale_date)
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (series ROWS 6 PRECEDING) AS revenue_7d,
       coalesce(sum(revenue) OVER (series ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 0) AS previous_7d,
       sum(revenue) OVER series AS revenue_to_date
FROM daily
WINDOW series AS (PARTITION BY store_id ORDER BY sale_date)
