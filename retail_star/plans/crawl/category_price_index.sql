-- uses: priced_records
SELECT week_start, category, count(*) AS n_products, 100 * geomean(relative) AS price_index
FROM (
    SELECT date_trunc('week', started_at)::DATE AS week_start, p.category, product_id,
           median(r.price::DOUBLE) / max(p.price) AS relative
    FROM priced_records r JOIN crawls USING (crawl_id) JOIN products p USING (product_id)
    WHERE r.price > 0 AND p.price > 0
    GROUP BY ALL
)
GROUP BY ALL
