-- uses: selected_hours
SELECT preset, file_name, days_back, count(line) > 0 AS present, count(line) AS lines,
       count(*) FILTER (json_valid(line)) AS records
FROM selected_hours LEFT JOIN archive_lines USING (file_name)
GROUP BY ALL
