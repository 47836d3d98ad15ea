-- uses: parsed_pings
SELECT courier_id, lat, lon, ts FROM parsed_pings WHERE on_globe
