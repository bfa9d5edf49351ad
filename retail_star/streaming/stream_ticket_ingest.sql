SELECT DISTINCT *, sold_at::DATE AS sale_date,
       CASE WHEN sold_at IS NULL THEN 'undated'
            WHEN loaded_at > sold_at + INTERVAL 1 HOUR THEN 'late'
            ELSE 'on_time' END AS arrival
FROM tickets
