-- uses: raw_records
SELECT origin::BIGINT AS request_id, place::INT AS position, requested_repo,
       j ->> '$.id' AS event_id, j ->> '$.type' AS event_type, j ->> '$.repo.name' AS repo_name,
       j ->> '$.actor.login' AS actor_login, j ->> '$.created_at' AS created_at_text
FROM raw_records
WHERE source = 'api'
