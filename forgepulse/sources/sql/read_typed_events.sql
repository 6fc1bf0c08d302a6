-- uses: screened_records
SELECT origin AS file_name, place AS line_no, event_id, event_type,
       CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(j ->> '$.repo.id' AS BIGINT) END AS repo_id,
       repo_name, j ->> '$.repo.url' AS repo_url,
       CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(j ->> '$.actor.id' AS BIGINT) END AS actor_id,
       j ->> '$.actor.login' AS actor_login, j ->> '$.org.login' AS org_login,
       CASE WHEN json_exists(j, '$.public') THEN is_public END AS is_public, created_at
FROM screened_records
WHERE source = 'archive' AND json_type(j) = 'OBJECT'
