-- Every listed package with each event that it matches, or with nulls if there is none.
SELECT *
FROM (SELECT DISTINCT package_name FROM package_list)
LEFT JOIN stored_events
  ON lower(repo_name) LIKE '%' || package_name || '%'
  OR repo_name LIKE '%' || package_name || '-dev%'
  OR repo_name LIKE '%' || package_name || 'lib%'
