-- uses: paid_sales
WITH selling_days AS (
    SELECT product_id, sold_at::DATE AS day, list(price ORDER BY price)[(count(*) + 1) // 2] AS price,
           sum(quantity) AS units
    FROM paid_sales GROUP BY product_id, day
), compared AS (
    SELECT *, (SELECT list(e.price ORDER BY e.price)[(count(*) + 1) // 2] FROM selling_days e
               WHERE e.product_id = d.product_id AND e.day BETWEEN d.day - 28 AND d.day - 1) AS regular
    FROM selling_days d
), judged AS (
    SELECT *, coalesce(100 * price::DECIMAL(29,2) <= 95 * regular::DECIMAL(29,2), false) AS discounted FROM compared
), numbered AS (
    SELECT *, count(*) FILTER (NOT discounted) OVER (PARTITION BY product_id ORDER BY day) AS run,
           avg(units) FILTER (NOT discounted) OVER (PARTITION BY product_id) AS usual
    FROM judged
)
SELECT product_id, min(day) AS start_date, max(day) AS end_date, count(*) AS n_days, sum(units)::BIGINT AS units,
       avg(1 - price::DOUBLE / regular::DOUBLE) AS depth, avg(units) / max(usual) AS lift
FROM numbered WHERE discounted GROUP BY product_id, run
