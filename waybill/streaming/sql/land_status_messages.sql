-- uses: accepted_status_messages
SELECT order_id, courier_id, status, ts FROM accepted_status_messages
