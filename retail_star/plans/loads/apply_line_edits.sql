-- uses: unique_lines
WITH deciding AS (
    SELECT * FROM line_edits
    WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY ticket_id, line_no ORDER BY edited_at DESC, edit_id DESC) = 1
), merged AS (
    SELECT ticket_id, line_no, product_id, quantity, price, 'original' AS origin
    FROM unique_lines ANTI JOIN deciding USING (ticket_id, line_no)
    UNION ALL
    SELECT ticket_id, line_no, e.product_id, e.quantity, e.price,
           CASE WHEN loaded_at IS NULL THEN 'inserted' ELSE 'updated' END
    FROM deciding e LEFT JOIN unique_lines USING (ticket_id, line_no)
    WHERE op = 'upsert'
)
SELECT ticket_id, line_no, product_id, quantity, price, (price::DECIMAL(29,2) * quantity)::DECIMAL(29,2) AS line_amount,
       origin, coalesce(sum(line_amount) OVER (PARTITION BY ticket_id), 0) AS total_paid
FROM merged
