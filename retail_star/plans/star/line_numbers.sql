-- uses: unique_lines
SELECT ticket_id, line_no, row_number() OVER (ORDER BY ticket_id, line_no) AS ticket_item_id FROM unique_lines
