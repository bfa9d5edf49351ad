-- uses: unique_tickets, unique_lines
SELECT 'ticket_repeats' AS check_name, count(*) AS n_checked, count(*) - count(DISTINCT ticket_id) AS n_failed
FROM tickets
UNION ALL SELECT 'ticket_without_lines', count(*),
                 count(*) FILTER (ticket_id NOT IN (SELECT ticket_id FROM ticket_lines))
FROM unique_tickets
UNION ALL SELECT 'ticket_null_store', count(*), count(*) - count(store_id) FROM unique_tickets
UNION ALL SELECT 'ticket_unknown_store', count(*),
                 count(store_id) FILTER (store_id NOT IN (SELECT store_id FROM stores))
FROM unique_tickets
UNION ALL SELECT 'ticket_null_time', count(*), count(*) - count(sold_at) FROM unique_tickets
UNION ALL SELECT 'line_repeats', count(*), count(*) - count(DISTINCT (ticket_id, line_no)) FROM ticket_lines
UNION ALL SELECT 'line_without_ticket', count(*), count(*) FILTER (ticket_id NOT IN (SELECT ticket_id FROM tickets))
FROM unique_lines
UNION ALL SELECT 'line_null_product', count(*), count(*) - count(product_id) FROM unique_lines
UNION ALL SELECT 'line_unknown_product', count(*),
                 count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products))
FROM unique_lines
UNION ALL SELECT 'line_after_gap', count(*), count(*) FILTER (line_no > 1 AND previous_no IS DISTINCT FROM line_no - 1)
FROM (SELECT line_no::BIGINT AS line_no, lag(line_no) OVER (PARTITION BY ticket_id ORDER BY line_no) AS previous_no
      FROM unique_lines)
