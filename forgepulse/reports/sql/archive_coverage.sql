-- uses: screened_records
WITH archived AS (
    SELECT origin_time AS file_hour, outcome = 'kept' AS is_usable,
           CASE WHEN outcome = 'kept' AND created_at < origin_time
                THEN (epoch_us(origin_time) - epoch_us(created_at)) // 1000000 END AS delay
    FROM screened_records
    WHERE source = 'archive'
), hours AS (
    SELECT unnest(generate_series(min(file_hour), max(file_hour), INTERVAL 1 HOUR)) AS file_hour
    FROM archived
)
SELECT file_hour, count(is_usable) > 0 AS present, count(is_usable) AS lines,
       count(*) FILTER (is_usable) AS usable_events, count(delay) AS late_events,
       max(delay) AS max_delay_seconds
FROM hours LEFT JOIN archived USING (file_hour)
GROUP BY file_hour
