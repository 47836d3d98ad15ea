-- uses: parsed_pings
SELECT courier_id, lat, lon, event_time FROM parsed_pings WHERE on_globe
