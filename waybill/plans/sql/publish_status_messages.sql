-- uses: backfill_status_events
SELECT to_json(fields)::VARCHAR AS payload, fields.*
FROM (SELECT * REPLACE (strftime(ts, '%Y-%m-%dT%H:%M:%SZ') AS ts) FROM backfill_status_events)
    AS fields
