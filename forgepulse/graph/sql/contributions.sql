-- Events per named repository and named account, without declared bots.
SELECT repo_name, actor_login, count(*) AS events
FROM stored_events
WHERE repo_name <> '' AND actor_login <> '' AND NOT ends_with(actor_login, '[bot]')
GROUP BY ALL
