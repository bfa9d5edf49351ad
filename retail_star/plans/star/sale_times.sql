SELECT DISTINCT ticket_id, sold_at, strftime(sold_at, '%Y-%m-%d %H:%M:%S') AS sold_at_text FROM tickets
