-- uses: unique_lines
SELECT ticket_id, line_no, quantity, price, line_amount FROM unique_lines
