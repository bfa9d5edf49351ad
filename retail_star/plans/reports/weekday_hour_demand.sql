-- uses: fact_tickets
SELECT vendor_type, isodow(sold_at)::INT AS weekday_no, hour(sold_at)::INT AS hour_of_day,
       count(*) AS n_tickets, sum(total_paid) AS revenue, avg(num_products) AS mean_lines,
       list_sort(list(total_paid))[(count(*) + 1) // 2] AS median_total
FROM fact_tickets LEFT JOIN stores USING (store_id)
WHERE sold_at IS NOT NULL
GROUP BY ALL
