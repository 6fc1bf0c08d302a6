-- uses: contributions
WITH ranked AS (
    SELECT *, sum(events) OVER repo AS total, count(*) OVER repo AS contributors,
           row_number() OVER busiest_first AS place, sum(events) OVER busiest_first AS so_far
    FROM contributions
    WINDOW repo AS (PARTITION BY repo_name),
           busiest_first AS (PARTITION BY repo_name ORDER BY events DESC, actor_login)
)
SELECT repo_name, total::BIGINT AS total_events, contributors, max(events) / total AS top_share,
       min(place) FILTER (2 * so_far >= total) AS core_contributors,
       sum(events * (contributors + 1 - 2 * place)) / (contributors * total) AS gini
FROM ranked
WHERE total >= 10
GROUP BY repo_name, total, contributors
