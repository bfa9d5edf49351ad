-- uses: unique_tickets
SELECT ticket_id, line_no,
       CASE WHEN t.loaded_at IS NULL THEN 'no_ticket'
            WHEN sold_at IS NULL THEN 'no_time'
            WHEN store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown_store'
            WHEN product_id IS NULL OR quantity IS NULL OR price IS NULL THEN 'incomplete'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
            WHEN quantity < 1 THEN 'bad_quantity'
            ELSE 'accepted' END AS verdict,
       n_copies
FROM (SELECT *, count(*) AS n_copies FROM ticket_lines GROUP BY ALL) LEFT JOIN unique_tickets t USING (ticket_id)
