SELECT event_id, repo_name, event_type, actor_login, created_at, min(list_position) AS list_position
FROM stored_events JOIN watched_repos USING (repo_name)
GROUP BY ALL
