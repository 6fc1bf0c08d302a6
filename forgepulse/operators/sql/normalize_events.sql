-- uses: screened_records
SELECT origin AS file_name, place AS line_no, event_id, event_type, repo_name, repo_owner,
       actor_login, org_login, created_at, is_public,
       -- Spark spells a character beyond 16 bits as two escapes.
       array_to_string([
           if(ord(c) < 65536, c, printf('\u%X\u%X', 55232 + ord(c) // 1024, 56320 + ord(c) % 1024))
           FOR c IN regexp_extract_all(payload, '[\x{0}-\x{FFFF}]+|.')
       ], '') AS payload,
       raw_event, processed_at, hour_of_day, day_of_week, month, year
FROM screened_records
WHERE source = 'archive' AND outcome = 'kept'
