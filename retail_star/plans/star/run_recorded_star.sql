-- uses: headed_lines, dim_stores, dim_products
SELECT ticket_id, customer_id, l.store_id, store_name, lat, lon, strftime(sold_at, '%Y-%m-%d %H:%M:%S') AS sold_at_text,
       count(*) AS num_products, coalesce(sum(p.price::DECIMAL(29,2) * quantity), 0) AS total_paid
FROM headed_lines l
JOIN dim_products p USING (product_id)
JOIN dim_stores s ON l.store_id IS NOT DISTINCT FROM s.store_id
GROUP BY ALL
