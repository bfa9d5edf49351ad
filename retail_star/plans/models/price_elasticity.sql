-- uses: unique_lines
SELECT product_id, count(*) AS n_lines, count(DISTINCT price) AS n_prices,
       regr_slope(ln(quantity), ln(price)) AS elasticity, regr_intercept(ln(quantity), ln(price)) AS intercept
FROM unique_lines
WHERE product_id IS NOT NULL AND price > 0 AND quantity > 0
GROUP BY product_id
HAVING count(*) >= 30 AND max(price) >= 1.01 * min(price)::DECIMAL(20,2)
