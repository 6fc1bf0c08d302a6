-- uses: repository_overlaps
SELECT repo_a AS repo_name, repo_b AS related_repo,
       (row_number() OVER (PARTITION BY repo_a ORDER BY jaccard DESC, shared DESC, repo_b))::INT
           AS neighbour_rank,
       shared AS shared_contributors, jaccard
FROM repository_overlaps
WHERE shared >= 2
QUALIFY neighbour_rank <= 10
