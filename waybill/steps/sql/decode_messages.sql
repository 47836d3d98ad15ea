-- uses: decoded_gps_messages
SELECT * FROM decoded_gps_messages
