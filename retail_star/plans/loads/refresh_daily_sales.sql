-- uses: headed_lines
SELECT store_id, sold_at::DATE AS sale_date, count(DISTINCT ticket_id) AS n_tickets, count(*) AS n_lines,
       coalesce(sum(line_amount), 0) AS revenue,
       CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'restated' ELSE 'new' END AS change_type
FROM (SELECT *, greatest(loaded_at, header_loaded_at) < TIMESTAMP '2024-03-15' AS early FROM headed_lines)
WHERE sold_at IS NOT NULL
GROUP BY ALL
