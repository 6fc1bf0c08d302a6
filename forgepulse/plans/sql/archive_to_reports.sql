-- uses: load_archive_into_table
WITH events AS (FROM load_archive_into_table),
scale AS (
    SELECT count(*) AS total_events,
           (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 86400000000 AS date_range_days
    FROM events
), top_type AS (
    SELECT event_type AS top_event_type, count(*) AS top_event_count
    FROM events GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 1
), top_repo AS (
    SELECT repo_name AS top_repo, count(*) AS top_repo_events,
           count(DISTINCT actor_login) AS top_repo_contributors
    FROM events WHERE repo_name <> '' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
), top_hour AS (
    SELECT hour_of_day AS busiest_hour, count(*) AS busiest_hour_events
    FROM events GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
), top_day AS (
    SELECT day_of_week AS busiest_day, count(*) AS n
    FROM events GROUP BY 1 ORDER BY 2 DESC, min(isodow(created_at)) LIMIT 1
)
SELECT * EXCLUDE (n),
       ((20000 * n + total_events) // (2 * total_events)) / 100 AS busiest_day_percentage
FROM scale POSITIONAL JOIN top_type POSITIONAL JOIN top_repo
POSITIONAL JOIN top_hour POSITIONAL JOIN top_day
