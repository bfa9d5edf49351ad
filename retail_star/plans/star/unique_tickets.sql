SELECT DISTINCT * FROM tickets
