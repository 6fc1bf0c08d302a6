WITH weeks AS (
    SELECT repo_name, date_trunc('week', created_at)::DATE AS week_start, count(*) AS n
    FROM stored_events
    WHERE created_at >= '2024-01-31'
    GROUP BY ALL
), compared AS (
    SELECT *, lag(n) OVER in_order AS p, avg(n) OVER (in_order ROWS 3 PRECEDING) AS mean
    FROM weeks
    WINDOW in_order AS (PARTITION BY repo_name ORDER BY week_start)
)
SELECT repo_name, week_start, n AS weekly_events, p AS prev_week_events,
       coalesce(sign(n - p) * ((20000 * abs(n - p) + p) // (2 * p)), 0) / 100 AS growth_percentage,
       mean AS moving_avg_4_weeks,
       CASE WHEN growth_percentage > 50 THEN 'Rapid Growth'
            WHEN growth_percentage > 20 THEN 'Steady Growth'
            WHEN growth_percentage < -20 THEN 'Declining'
            ELSE 'Stable'
       END AS trend_category
FROM compared
