SELECT DISTINCT *, (price::DECIMAL(29,2) * quantity)::DECIMAL(29,2) AS line_amount FROM ticket_lines
