-- uses: paid_sales
WITH weekly AS (
    SELECT product_id, date_trunc('week', sold_at)::DATE AS week_start, sum(quantity) AS u, sum(line_amount) AS r
    FROM paid_sales GROUP BY ALL
), compared AS (
    SELECT * FROM weekly
    FULL JOIN (SELECT product_id, week_start + 7 AS week_start, u AS u0, r AS r0 FROM weekly)
    USING (product_id, week_start)
)
SELECT week_start, category, coalesce(sum(r0), 0) AS previous_revenue, coalesce(sum(r), 0) AS revenue,
       coalesce(sum((u - u0) * r0::DOUBLE / u0), 0) AS volume_effect,
       coalesce(sum(r::DOUBLE - u * r0::DOUBLE / u0), 0) AS price_effect,
       coalesce(sum(r) FILTER (u0 IS NULL), 0) AS gained, coalesce(sum(r0) FILTER (u IS NULL), 0) AS lost
FROM compared LEFT JOIN products USING (product_id)
WHERE week_start > (SELECT min(week_start) FROM weekly) AND week_start <= (SELECT max(week_start) FROM weekly)
GROUP BY ALL
