SELECT event_id, repo_name, recency_rank, (recency_rank + 99) // 100 AS page_no, event_type,
       actor_login, created_at
FROM (
    SELECT *, (row_number() OVER (PARTITION BY repo_name ORDER BY created_at DESC, event_id))::INT
                  AS recency_rank
    FROM stored_events
)
WHERE recency_rank <= 500
