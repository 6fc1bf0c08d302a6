WITH active AS (
    SELECT DISTINCT actor_login, created_at::DATE AS day,
           min(created_at::DATE) OVER (PARTITION BY actor_login) AS debut
    FROM stored_events
    WHERE actor_login <> ''
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM active
)
SELECT date, count(DISTINCT actor_login) FILTER (day = date) AS active_1d,
       count(DISTINCT actor_login) FILTER (day > date - 7) AS active_7d,
       count(DISTINCT actor_login) AS active_30d,
       count(DISTINCT actor_login) FILTER (debut = date) AS new_contributors
FROM calendar LEFT JOIN active ON day BETWEEN date - 29 AND date
GROUP BY date
