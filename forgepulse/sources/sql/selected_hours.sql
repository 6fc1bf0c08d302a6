-- The files that each preset selects on 2024-04-30.
SELECT preset, (DATE '2024-04-30' - days_back) || '-' || hour || '.json.gz' AS file_name,
       days_back, hour
FROM (VALUES ('busy', [0, 1, 2], [12, 15, 18]), ('extra', [0], [10, 11, 13, 14]),
             ('single', [1], [15]), ('backfill', [0, 1, 2], [13])) AS presets(preset, days, hours),
     unnest(days) AS d(days_back), unnest(hours) AS h(hour)
