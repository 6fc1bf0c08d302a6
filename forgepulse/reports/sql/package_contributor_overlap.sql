-- uses: package_events
WITH communities AS (
    SELECT package_name,
           coalesce(list(DISTINCT actor_login) FILTER (actor_login <> ''), []) AS logins
    FROM package_events
    GROUP BY ALL
)
SELECT a.package_name AS package_a, b.package_name AS package_b,
       len(a.logins) AS contributors_a, len(b.logins) AS contributors_b,
       len(list_intersect(a.logins, b.logins)) AS shared_contributors,
       shared_contributors / nullif(contributors_a + contributors_b - shared_contributors, 0)
           AS jaccard
FROM communities a JOIN communities b ON a.package_name < b.package_name
