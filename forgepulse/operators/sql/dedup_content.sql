-- uses: screened_records
SELECT origin AS file_name, place AS line_no, event_id,
       count(*) OVER (PARTITION BY fingerprint) AS copies, fingerprint
FROM (SELECT *, sha256(json_normalize(j)::VARCHAR) AS fingerprint FROM screened_records)
WHERE source = 'archive' AND problem IS NULL
QUALIFY row_number() OVER (PARTITION BY fingerprint ORDER BY origin_time, place) = 1
