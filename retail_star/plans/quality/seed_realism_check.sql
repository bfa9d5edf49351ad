-- uses: unique_tickets, unique_lines, ticket_totals
WITH observed(attribute, value) AS (
    SELECT 'store', store_id FROM unique_tickets
    UNION ALL SELECT 'product', product_id FROM unique_lines
    UNION ALL SELECT 'lines', num_products::VARCHAR FROM unique_tickets LEFT JOIN ticket_totals USING (ticket_id)
    UNION ALL SELECT 'quantity', quantity::VARCHAR FROM unique_lines
), allowed(attribute, value) AS (
    SELECT 'store', store_id FROM stores
    UNION ALL SELECT 'product', product_id FROM products
    UNION ALL SELECT 'lines', unnest(range(1, 11))::VARCHAR
    UNION ALL SELECT 'quantity', unnest(range(1, 6))::VARCHAR
), counted AS (
    SELECT a.attribute, count(o.value) AS seen, avg(count(o.value)) OVER (PARTITION BY a.attribute) AS expected
    FROM allowed a LEFT JOIN observed o ON a.attribute = o.attribute AND a.value = o.value
    GROUP BY a.attribute, a.value
)
SELECT attribute, count(seen) AS n_values, coalesce(sum(seen), 0)::BIGINT AS n_inside,
       (SELECT count(*) FROM observed o WHERE o.attribute = named.attribute) - n_inside AS n_outside,
       sum(pow(seen - expected, 2) / nullif(expected, 0)) AS chi_square,
       sum(abs(seen - expected)) / (2 * nullif(n_inside, 0)) AS total_variation
FROM (VALUES ('store'), ('product'), ('lines'), ('quantity')) named(attribute) LEFT JOIN counted USING (attribute)
GROUP BY attribute
