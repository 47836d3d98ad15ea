-- uses: parsed_pings, curate_status_events, newest_files
SELECT courier_id, lat, lon, event_time, order_id, status, e.ts
FROM parsed_pings LEFT JOIN curate_status_events AS e USING (courier_id)
WHERE on_globe AND file_name IN (SELECT file_name FROM newest_files WHERE dataset = 'gps')
