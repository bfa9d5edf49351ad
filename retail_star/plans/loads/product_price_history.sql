-- uses: price_listings
WITH flagged AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY started_at, crawl_id) AS changed
    FROM price_listings
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY product_id ORDER BY started_at, crawl_id))::BIGINT AS version_no
    FROM flagged
)
SELECT product_id, version_no, price, min(started_at) AS valid_from,
       lead(min(started_at)) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to, count(*) AS n_sightings
FROM numbered
GROUP BY product_id, version_no, price
