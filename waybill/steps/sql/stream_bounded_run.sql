-- uses: land_status_messages
SELECT * FROM land_status_messages
