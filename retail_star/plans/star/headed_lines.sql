-- uses: unique_lines, unique_tickets
SELECT l.*, customer_id, store_id, sold_at, t.loaded_at AS header_loaded_at
FROM unique_lines l JOIN unique_tickets t USING (ticket_id)
