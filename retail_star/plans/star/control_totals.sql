-- uses: headed_lines
SELECT count(DISTINCT ticket_id) AS n_tickets, count(*) AS total_items, coalesce(sum(line_amount), 0) AS total_paid
FROM headed_lines
