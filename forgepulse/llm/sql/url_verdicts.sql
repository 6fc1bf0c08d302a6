WITH sites (site, folder, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), patterns (pattern, expression) AS (
    SELECT '^' || word || '^', '(^|[^a-z0-9])' || word || '([^a-z0-9]|$)'
    FROM unnest(['casino', 'jackpot', 'porn', 'xxx', 'viagra']) AS listed (word)
    UNION ALL VALUES ('/wp-login.php^', '/wp-login\.php([^a-z0-9]|$)'),
        ('^add-to-cart=', '(^|[^a-z0-9])add-to-cart='), ('/redirect?*url=', '/redirect\?.*url=')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1) AS address,
        translate(address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract(lowered, '^[^/?#]*') AS host,
        regexp_extract(address, '^[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), judged AS (
    SELECT *, (
        SELECT arg_max({'name': site || folder, 'verdict': verdict}, length(site || folder))
        FROM sites WHERE ends_with('.' || host, '.' || site) AND starts_with(path, folder)
    ) AS longest, (
        SELECT max(pattern) FROM patterns WHERE regexp_matches(lowered, '(?s)' || expression)
    ) AS matched
    FROM parts
)
SELECT page_id, host, path, longest.name AS rule,
    coalesce(longest.verdict, if(matched IS NULL, 'allow', 'block')) AS verdict,
    if(longest IS NULL, matched, NULL) AS pattern
FROM judged
