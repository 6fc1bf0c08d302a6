-- uses: package_events
WITH weeks AS (
    SELECT package_name, date_trunc('week', created_at)::DATE AS week_start, count(*) AS n,
           count(DISTINCT actor_login) AS unique_contributors
    FROM package_events
    WHERE created_at >= '2024-01-31'
    GROUP BY ALL
)
SELECT package_name, week_start, n AS weekly_events, unique_contributors,
       coalesce(sign(n - p) * ((20000 * abs(n - p) + p) // (2 * p)), 0) / 100 AS growth_percentage,
       CASE WHEN growth_percentage > 50 THEN 'Rapid Growth'
            WHEN growth_percentage > 20 THEN 'Steady Growth'
            WHEN growth_percentage < -20 THEN 'Declining'
            ELSE 'Stable'
       END AS trend_category
FROM (SELECT *, lag(n) OVER (PARTITION BY package_name ORDER BY week_start) AS p FROM weeks)
