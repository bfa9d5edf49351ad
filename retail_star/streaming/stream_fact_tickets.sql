-- uses: headed_lines
SELECT ticket_id, customer_id, store_id, store_name, lat, lon, sold_at,
       count(*) AS num_products, coalesce(sum(line_amount), 0) AS total_paid
FROM headed_lines LEFT JOIN stores USING (store_id)
WHERE loaded_at BETWEEN header_loaded_at - INTERVAL 1 HOUR AND header_loaded_at + INTERVAL 1 HOUR
GROUP BY ALL
