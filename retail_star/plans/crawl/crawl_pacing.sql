SELECT floor(date_diff('microsecond', previous, fetched_at) / 500000) / 2 AS pause_seconds, count(*) AS n_requests,
       count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed, count(*) FILTER (status = 429) AS n_throttled,
       n_throttled / n_requests AS throttled_share
FROM (
    SELECT *, lag(fetched_at) OVER (PARTITION BY crawl_id ORDER BY fetched_at, feed, page) AS previous
    FROM (SELECT DISTINCT * FROM landed_pages)
)
GROUP BY 1
