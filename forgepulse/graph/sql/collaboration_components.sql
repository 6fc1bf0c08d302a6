-- uses: contributions, repository_overlaps
WITH RECURSIVE lowest(repo_name, component) USING KEY (repo_name) AS (
    SELECT DISTINCT repo_name, repo_name FROM contributions
    UNION ALL
    SELECT repo_b, min(changed.component)
    FROM lowest changed
    JOIN repository_overlaps ON repo_a = changed.repo_name
    JOIN recurring.lowest known ON known.repo_name = repo_b
    WHERE changed.component < known.component
    GROUP BY repo_b
), sizes AS (
    SELECT component, count(DISTINCT repo_name) AS component_repos,
           count(DISTINCT actor_login) AS component_contributors
    FROM lowest JOIN contributions USING (repo_name)
    GROUP BY component
)
SELECT * FROM lowest JOIN sizes USING (component)
