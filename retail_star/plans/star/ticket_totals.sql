-- uses: unique_lines
SELECT ticket_id, count(*) AS num_products, coalesce(sum(line_amount), 0) AS total_paid,
       count(*) - count(line_amount) AS n_unpriced
FROM unique_lines
GROUP BY ticket_id
