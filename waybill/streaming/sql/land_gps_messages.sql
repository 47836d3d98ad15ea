-- uses: decoded_gps_messages
SELECT courier_id, lat, lon, ts FROM decoded_gps_messages WHERE reason IS NULL
