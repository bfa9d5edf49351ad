-- uses: store_records
WITH sightings AS (
    SELECT r.*, started_at
    FROM store_records r JOIN crawls USING (crawl_id)
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_id, store_id ORDER BY page, pos) = 1
), runs AS (
    -- Within a run of equal values both row numbers rise in step, so their difference identifies it.
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY started_at, crawl_id) AS place,
           row_number() OVER (PARTITION BY store_id, store_name, lat, lon, vendor_type ORDER BY started_at, crawl_id)
               AS place_among_equal
    FROM sightings
)
SELECT store_id, row_number() OVER versions AS version_no, store_name, lat, lon, vendor_type,
       min(started_at) AS valid_from, lead(min(started_at)) OVER versions AS valid_to, count(*) AS n_sightings
FROM runs
GROUP BY store_id, store_name, lat, lon, vendor_type, place - place_among_equal
WINDOW versions AS (PARTITION BY store_id ORDER BY min(place))
