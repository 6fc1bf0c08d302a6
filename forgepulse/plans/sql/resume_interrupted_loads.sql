WITH debuts AS (
    SELECT event_id, min(load_no) AS first_load
    FROM staged_events ANTI JOIN stored_events USING (event_id)
    GROUP BY event_id
), loads AS (
    SELECT load_no, count(*) AS rows_received, count(DISTINCT event_id) AS ids,
           count(DISTINCT event_id) FILTER (first_load = load_no) AS inserted
    FROM staged_events LEFT JOIN debuts USING (event_id)
    GROUP BY load_no
)
SELECT load_no, rows_received, inserted, ids - inserted AS replaced,
       rows_received - ids AS superseded,
       ((SELECT count(*) FROM stored_events) + sum(inserted) OVER (ORDER BY load_no))::BIGINT
           AS table_rows
FROM loads
