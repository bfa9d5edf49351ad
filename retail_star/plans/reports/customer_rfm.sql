-- uses: unique_tickets, ticket_totals
WITH measured AS (
    SELECT customer_id, (max(max(sold_at::DATE)) OVER () - max(sold_at::DATE))::INT AS recency_days,
           count(*) AS frequency, coalesce(sum(total_paid), 0) AS monetary
    FROM unique_tickets LEFT JOIN ticket_totals USING (ticket_id)
    WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM measured
