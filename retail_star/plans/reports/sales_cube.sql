-- uses: sales_mart
SELECT vendor_type, category, week_start,
       grouping(vendor_type) = 1 AS all_types, grouping(category) = 1 AS all_categories,
       grouping(week_start) = 1 AS all_weeks,
       count(*) AS n_lines, count(DISTINCT ticket_id) AS n_tickets,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_amount), 0) AS revenue
FROM (SELECT *, date_trunc('week', sale_date)::DATE AS week_start FROM sales_mart)
GROUP BY CUBE (vendor_type, category, week_start)
HAVING count(*) > 0
