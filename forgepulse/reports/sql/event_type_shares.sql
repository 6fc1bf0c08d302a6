-- uses: event_types
SELECT event_type, count, ((2000 * count + shown) // (2 * shown)) / 10 AS share_of_shown
FROM event_types, (SELECT sum(count) AS shown FROM event_types)
