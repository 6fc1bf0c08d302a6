-- Each staged id's last row.
SELECT * EXCLUDE (load_no, staging_id)
FROM staged_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_no DESC, staging_id DESC) = 1
