-- uses: quality_type_counts
SELECT event_type, count, ((20000 * count + total) // (2 * total)) / 100 AS percentage
FROM quality_type_counts, (SELECT count(*) AS total FROM stored_events)
ORDER BY count DESC, event_type NULLS LAST
LIMIT 10
