SELECT DISTINCT * FROM landed_pages
