WITH visits AS (
    SELECT customer_id, date_trunc('week', sold_at)::DATE AS week_start,
           min(week_start) OVER (PARTITION BY customer_id) AS cohort_week
    FROM tickets
    WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY cohort_week
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT customer_id) AS n_active, n_active / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
