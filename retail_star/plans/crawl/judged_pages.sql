-- Every distinct page with its elements and its label.
WITH opened AS (
    SELECT *,
           CASE WHEN status = 200 AND json_valid(body)
                THEN json_extract(body, CASE WHEN feed = 'stores' THEN '$.data.finalResult' ELSE '$.items' END)
           END AS listed
    FROM (SELECT DISTINCT * FROM landed_pages)
), split AS (
    SELECT *, CASE WHEN json_type(listed) = 'ARRAY' THEN json_extract(listed, '$[*]') ELSE [] END AS elements
    FROM opened
), inspected AS (
    SELECT *,
           list_position(
               [json_type(e) IS DISTINCT FROM 'OBJECT'
                OR (feed = 'stores' AND coalesce(json_type(e, '$.data'), 'OBJECT') != 'OBJECT') FOR e IN elements],
               true) AS first_bad
    FROM split
)
SELECT crawl_id, feed, page, status, fetched_at, elements,
       CASE WHEN status IS NULL THEN 'fetch_error'
            WHEN status != 200 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
            WHEN len(elements) = 0 THEN 'no_records'
            WHEN first_bad IS NOT NULL THEN 'bad_record'
            ELSE 'ok' END AS label,
       len(elements)::INT AS n_elements,
       coalesce(first_bad - 1, len(elements))::INT AS n_usable
FROM inspected
