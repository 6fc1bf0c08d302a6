-- uses: raw_records, selected_hours
WITH taken AS (
    SELECT * FROM raw_records JOIN selected_hours ON origin = file_name
    WHERE source = 'archive' AND preset IN ('busy', 'extra')
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY place)
            <= if(preset = 'busy', 20000, 25000)
)
SELECT row_number() OVER (ORDER BY preset, days_back, hour, place) AS position, file_name,
       place AS line_no, j ->> '$.id' AS event_id
FROM taken
WHERE j IS NOT NULL
QUALIFY position <= 50000
