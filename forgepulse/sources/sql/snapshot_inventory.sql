SELECT file_name, saved_at, json_type(j) IS DISTINCT FROM 'ARRAY' AS is_damaged,
       coalesce(json_array_length(j), 0)::BIGINT AS records
FROM (SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS j FROM raw_snapshots)
