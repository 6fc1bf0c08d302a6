WITH events AS (
    SELECT event_type, created_at, count(*) OVER (PARTITION BY event_type) AS of_type,
           (CASE WHEN json_valid(payload) THEN payload END)::JSON AS j
    FROM stored_events
), fields AS (
    SELECT *, unnest(json_keys(j)) AS field, unnest(json_type(j, '$.*')) AS kind
    FROM events
    WHERE json_type(j) = 'OBJECT'
)
SELECT event_type, field,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind)
       END AS json_kind,
       count(*) AS events, min(created_at) AS first_seen, max(created_at) AS last_seen,
       ((20000 * count(*) + of_type) // (2 * of_type)) / 100 AS percentage
FROM fields
GROUP BY event_type, field, json_kind, of_type
