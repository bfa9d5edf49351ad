-- uses: unique_lines
WITH earned AS (
    SELECT product_id, count(line_no) AS n_lines, coalesce(sum(line_amount), 0) AS revenue
    FROM products LEFT JOIN unique_lines USING (product_id)
    GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER best AS rank_no, sum(revenue) OVER best - revenue AS ahead,
           sum(greatest(revenue, 0)) OVER () AS total
    FROM earned
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, n_lines, revenue, rank_no,
       CASE WHEN revenue > 0 THEN (ahead + revenue)::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'none'
            WHEN 100 * ahead < 80 * total THEN 'A'
            WHEN 100 * ahead < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
