WITH parsed AS (
    SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS j FROM api_pages
), sized AS (
    SELECT *, CASE WHEN json_type(j) = 'ARRAY' THEN json_array_length(j) END AS members FROM parsed
)
SELECT repo_name, count(*) AS requests, count(*) FILTER (status_code <> 200) AS failed,
       count(*) FILTER (status_code = 200 AND members IS NULL) AS damaged,
       count(*) FILTER (status_code = 200 AND members = 0) AS empty,
       coalesce(sum(members) FILTER (status_code = 200), 0)::BIGINT AS records,
       min(rate_remaining) AS lowest_rate_remaining
FROM sized
GROUP BY repo_name
