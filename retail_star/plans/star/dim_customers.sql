-- uses: unique_tickets, ticket_totals
SELECT customer_id, first(store_id ORDER BY n_there DESC, store_id) FILTER (store_id IS NOT NULL) AS home_store_id,
       count(DISTINCT store_id) AS n_stores, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
       count(*) AS n_tickets, coalesce(sum(total_paid), 0) AS total_paid
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, store_id) AS n_there FROM unique_tickets)
LEFT JOIN ticket_totals USING (ticket_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
