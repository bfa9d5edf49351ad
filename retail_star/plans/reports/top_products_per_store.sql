-- uses: headed_lines
SELECT store_id, (row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id))::INT AS rank_no,
       product_id, product_name, revenue, units
FROM (
    SELECT store_id, product_id, coalesce(sum(line_amount), 0) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM headed_lines
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
) LEFT JOIN products USING (product_id)
QUALIFY rank_no <= 10
