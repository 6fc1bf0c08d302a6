-- uses: contributions
WITH RECURSIVE arcs(node_kind, name, target_kind, target, events) AS (
    SELECT 'repository', repo_name, 'contributor', actor_login, events FROM contributions
    UNION ALL
    SELECT 'contributor', actor_login, 'repository', repo_name, events FROM contributions
), nodes AS (
    SELECT node_kind, name, sum(events)::BIGINT AS total_events, 1 / count(*) OVER () AS even_share
    FROM arcs
    GROUP BY node_kind, name
), scores(step, node_kind, name, score) AS (
    SELECT 0, node_kind, name, even_share FROM nodes
    UNION ALL
    SELECT step + 1, target_kind, target,
           0.15 * even_share + 0.85 * sum(score * events / total_events)
    FROM scores JOIN nodes USING (node_kind, name) JOIN arcs USING (node_kind, name)
    WHERE step < 20
    GROUP BY step, target_kind, target, even_share
)
SELECT node_kind, name, total_events, score
FROM nodes JOIN scores USING (node_kind, name)
WHERE step = 20
