-- uses: priced_records
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS size
    FROM (SELECT DISTINCT category, list_pos, product_id FROM priced_records WHERE product_id IS NOT NULL)
)
SELECT a.category AS first_category, b.category AS second_category, a.size AS n_first, b.size AS n_second,
       count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM listed a JOIN listed b ON a.product_id = b.product_id AND a.list_pos < b.list_pos
GROUP BY 1, 2, 3, 4
