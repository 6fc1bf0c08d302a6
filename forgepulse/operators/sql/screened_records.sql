-- Every raw record with its validation problem, its load outcome and the event table's columns.
-- uses: raw_records
WITH split AS (
    SELECT *, regexp_extract(
        j ->> '$.created_at',
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):?(\d\d)?)?$',
        ['local', 'sign', 'hours', 'minutes']) AS t
    FROM raw_records
), fields AS (
    SELECT * EXCLUDE (t), j ->> '$.id' AS event_id, j ->> '$.type' AS event_type,
           j ->> '$.repo.name' AS repo_name,
           if(json_exists(j, '$.actor.login'), j ->> '$.actor.login', '') AS actor_login,
           if(json_exists(j, '$.org.login'), j ->> '$.org.login', '') AS org_login,
           try_cast(t.local AS TIMESTAMP) - to_minutes(if(t.sign = '-', -1, 1) * (
               60 * coalesce(try_cast(t.hours AS INT), 0) + coalesce(try_cast(t.minutes AS INT), 0)
           )) AS created_at,
           CASE WHEN NOT json_exists(j, '$.public') THEN true
                WHEN json_type(j, '$.public') = 'BOOLEAN' THEN (j ->> '$.public') = 'true'
           END AS is_public,
           if(json_exists(j, '$.payload'), coalesce(json_extract(j, '$.payload'), 'null'), '{}')
               ::VARCHAR AS payload,
           CASE WHEN j IS NULL THEN 'malformed_json'
                WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
                WHEN NOT json_exists(j, '$.id') THEN 'missing_id'
                WHEN NOT json_exists(j, '$.type') THEN 'missing_type'
                WHEN NOT json_exists(j, '$.repo') THEN 'missing_repo'
                WHEN NOT json_exists(j, '$.actor') THEN 'missing_actor'
                WHEN NOT json_exists(j, '$.created_at') THEN 'missing_created_at'
                WHEN NOT json_exists(j, '$.repo.name') THEN 'invalid_repo'
           END AS problem
    FROM split
)
SELECT *, if(contains(repo_name, '/'), split_part(repo_name, '/', 1), '') AS repo_owner,
       line AS raw_event, TIMESTAMP '2024-04-30' AS processed_at,
       hour(created_at)::INT AS hour_of_day, dayname(created_at) AS day_of_week,
       strftime(created_at, '%Y-%m') AS month, year(created_at)::INT AS year,
       CASE WHEN problem IN ('malformed_json', 'invalid_repo') THEN problem
            WHEN problem IS NOT NULL THEN 'missing_field'
            WHEN event_id IS NULL THEN 'null_id'
            WHEN created_at IS NULL THEN 'bad_timestamp'
            WHEN repo_name IS NULL OR json_type(j, '$.actor') <> 'OBJECT'
                 OR json_type(j, '$.org') <> 'OBJECT' THEN 'invalid_nested'
            ELSE 'kept'
       END AS outcome
FROM fields
