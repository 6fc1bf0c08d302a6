SELECT processed_at::DATE AS load_date, column_name, count(*) AS total_rows,
       count(*) FILTER (value IS NULL) AS null_rows, count(*) FILTER (value = '') AS blank_rows,
       count(DISTINCT nullif(value, '')) AS distinct_values,
       ((20000 * (total_rows - null_rows - blank_rows) + total_rows) // (2 * total_rows)) / 100
           AS filled_percentage
FROM stored_events UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (event_type, repo_name, repo_owner, actor_login, org_login))
GROUP BY 1, 2
