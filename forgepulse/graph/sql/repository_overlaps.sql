-- Every ordered pair of repositories that have a contributor in common.
-- uses: contributions
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY repo_name) AS size FROM contributions)
SELECT a.repo_name AS repo_a, b.repo_name AS repo_b, a.size AS contributors_a,
       b.size AS contributors_b, count(*) AS shared, shared / (a.size + b.size - shared) AS jaccard
FROM sized a JOIN sized b ON a.actor_login = b.actor_login AND a.repo_name <> b.repo_name
GROUP BY a.repo_name, b.repo_name, a.size, b.size
