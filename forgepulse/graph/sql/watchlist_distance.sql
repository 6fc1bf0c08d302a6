-- uses: contributions, repository_overlaps
WITH RECURSIVE reached(repo_name, hops, nearest_watched) USING KEY (repo_name) AS (
    SELECT DISTINCT repo_name, 0, repo_name
    FROM contributions SEMI JOIN watched_repos USING (repo_name)
    UNION ALL
    SELECT repo_b, min(hops) + 1, min(nearest_watched)
    FROM reached JOIN repository_overlaps ON repo_a = repo_name
    WHERE repo_b NOT IN (SELECT repo_name FROM recurring.reached)
    GROUP BY repo_b
)
SELECT * FROM (SELECT DISTINCT repo_name FROM contributions) LEFT JOIN reached USING (repo_name)
