-- uses: parsed_pings
SELECT courier_id, lat, lon, file_name, event_time
FROM parsed_pings
WHERE on_globe
ORDER BY courier_id NULLS FIRST, event_time NULLS FIRST
