-- uses: headed_lines
SELECT * FROM headed_lines WHERE product_id IS NOT NULL AND price > 0 AND quantity > 0 AND sold_at IS NOT NULL
