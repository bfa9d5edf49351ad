-- uses: product_elements
SELECT crawl_id, e.category AS feed, page, pos, product_id,
       p.price AS catalog_price, e.price AS listed_price, fetched_at
FROM product_elements e JOIN products p USING (product_id)
WHERE e.price > 0 AND p.price > 0 AND 4 * abs(e.price::DECIMAL(20,2) - p.price) > p.price
