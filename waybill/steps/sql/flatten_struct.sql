-- uses: accepted_status_messages
SELECT * FROM accepted_status_messages
