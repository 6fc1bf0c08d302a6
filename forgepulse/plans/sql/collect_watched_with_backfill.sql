-- uses: watched_candidates
WITH distinct_events AS (
    SELECT * FROM watched_candidates
    WHERE problem IS NULL AND (source = 'api' OR record_no <= 50000)
    QUALIFY row_number() OVER (PARTITION BY source, content ORDER BY turn) = 1
)
SELECT row_number() OVER (ORDER BY turn) AS position, source, origin, place AS origin_position,
       event_id
FROM distinct_events
QUALIFY position <= 150000
