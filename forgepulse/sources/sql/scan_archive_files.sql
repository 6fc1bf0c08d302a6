-- uses: raw_records
SELECT origin AS file_name,
       row_number() OVER (PARTITION BY origin ORDER BY place) AS line_position,
       origin_time AS file_hour,
       CASE WHEN json_type(j) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(j) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(j))
       END AS json_kind,
       j ->> '$.id' AS event_id, line
FROM raw_records
WHERE source = 'archive'
QUALIFY j IS NOT NULL
