WITH counted AS (
    SELECT file_name, line_no, json_valid(line) AS is_record,
           row_number() OVER so_far AS lines,
           count(*) FILTER (json_valid(line)) OVER so_far AS records
    FROM archive_lines
    WINDOW so_far AS (PARTITION BY file_name ORDER BY line_no)
), capped AS (
    SELECT *, is_record AND if(mode = 'lines', lines, records) <= cap AS is_kept
    FROM counted,
         (VALUES ('lines', 20000), ('records', 50000), ('lines', 10), ('records', 10))
             AS caps(mode, cap)
)
SELECT mode, cap, file_name, count(*) FILTER (is_kept) AS kept,
       min(line_no) FILTER (is_kept) AS first_line_no, max(line_no) FILTER (is_kept) AS last_line_no
FROM capped
GROUP BY ALL
