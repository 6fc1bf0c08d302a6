-- uses: latest_staged
SELECT event_id,
       array_to_string(list_filter(
           ['event_type', 'repo_name', 'repo_owner', 'actor_login', 'org_login', 'created_at',
            'is_public', 'payload', 'raw_event', 'hour_of_day', 'day_of_week', 'month', 'year'],
           lambda name: (to_json(stored) ->> name) IS DISTINCT FROM (to_json(staged) ->> name)
       ), ',') AS changed_columns,
       stored.created_at AS old_created_at, staged.created_at AS new_created_at
FROM stored_events AS stored JOIN latest_staged AS staged USING (event_id)
WHERE changed_columns <> ''
