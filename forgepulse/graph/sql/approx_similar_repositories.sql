-- uses: repository_overlaps
SELECT repo_a, repo_b, contributors_a, contributors_b, jaccard AS approx_similarity
FROM repository_overlaps
WHERE repo_a < repo_b AND least(contributors_a, contributors_b) >= 5 AND jaccard >= 0.2
