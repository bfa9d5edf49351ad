-- uses: headed_lines
SELECT row_number() OVER (ORDER BY load_date, ticket_id, line_no) AS ticket_item_id,
       load_date, ticket_id, line_no, customer_id, sold_at, product_id, line_amount
FROM (SELECT *, greatest(loaded_at, header_loaded_at)::DATE AS load_date FROM headed_lines)
