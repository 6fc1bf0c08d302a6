WITH watched AS (
    FROM stored_events SEMI JOIN watched_repos USING (repo_name)
), grid AS (
    SELECT repo_name, total, day, dayname(DATE '2024-01-01' + day::INT) AS day_of_week,
           hour::INT AS hour_of_day
    FROM (SELECT repo_name, count(*) AS total FROM watched GROUP BY ALL),
         range(7) AS days(day), range(24) AS hours(hour)
)
SELECT repo_name, day_of_week, hour_of_day, count(event_id) AS event_count,
       ((20000 * event_count + total) // (2 * total)) / 100 AS percentage,
       row_number() OVER (PARTITION BY repo_name ORDER BY event_count DESC, day, hour_of_day) = 1
           AS is_peak
FROM grid LEFT JOIN watched USING (repo_name, day_of_week, hour_of_day)
GROUP BY repo_name, day_of_week, hour_of_day, day, total
