-- uses: judged_pages
SELECT feed, date_trunc('hour', fetched_at) AS window_start, count(*) AS n_pages,
       count(*) FILTER (label = 'ok') AS n_ok,
       count(*) FILTER (label = 'no_records') AS n_empty,
       count(*) FILTER (label NOT IN ('ok', 'no_records')) AS n_failed,
       count(*) FILTER (status = 429) AS n_throttled,
       sum(n_usable)::BIGINT AS n_records
FROM judged_pages
GROUP BY ALL
