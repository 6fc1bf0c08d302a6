-- uses: latest_staged
SELECT * EXCLUDE (raw_event) FROM latest_staged
UNION ALL BY NAME
SELECT * EXCLUDE (raw_event) FROM stored_events ANTI JOIN latest_staged USING (event_id)
