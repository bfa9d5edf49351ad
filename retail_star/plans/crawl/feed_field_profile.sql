-- uses: judged_pages
WITH objects AS (
    SELECT CASE WHEN feed = 'stores' THEN 'stores' ELSE 'products' END AS feed_kind,
           CASE WHEN feed = 'stores' THEN json_extract(element, '$.data') ELSE element END AS record,
           fetched_at,
           count(*) OVER (PARTITION BY feed = 'stores') AS n_objects
    FROM (SELECT feed, fetched_at, unnest(elements) AS element FROM judged_pages)
    WHERE json_type(record) = 'OBJECT'
), fields AS (
    SELECT *, unnest(json_keys(record)) AS field_name, lower(unnest(json_type(record, '$.*'))) AS kind FROM objects
)
SELECT feed_kind, field_name,
       CASE WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            WHEN kind = 'varchar' THEN 'string'
            ELSE kind END AS json_type,
       count(*) AS n_records, count(*) / max(n_objects) AS record_share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields
GROUP BY ALL
