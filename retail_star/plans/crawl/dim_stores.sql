-- uses: first_store_sightings
SELECT store_id, store_name, lat, lon, vendor_type FROM first_store_sightings
