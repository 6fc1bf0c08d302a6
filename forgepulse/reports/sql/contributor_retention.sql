WITH cohorts AS (
    SELECT actor_login, min(month) AS cohort_month,
           count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM stored_events
    WHERE actor_login <> ''
    GROUP BY actor_login
)
SELECT cohort_month, month AS active_month,
       date_diff('month', (cohort_month || '-01')::DATE, (month || '-01')::DATE)::INT
           AS months_since,
       cohort_size, count(DISTINCT actor_login) AS active_contributors,
       ((20000 * active_contributors + cohort_size) // (2 * cohort_size)) / 100
           AS retention_percentage
FROM stored_events JOIN cohorts USING (actor_login)
GROUP BY cohort_month, month, cohort_size
