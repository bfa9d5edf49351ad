SELECT DISTINCT ticket_id, customer_id, nullif(store_id, '') AS store_id, nullif(store_name, '') AS store_name,
       strftime(sold_at, '%Y-%m-%d %H:%M:%S') AS sold_at_text
FROM tickets LEFT JOIN stores USING (store_id)
