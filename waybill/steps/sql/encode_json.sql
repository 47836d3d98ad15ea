SELECT to_json(event)::VARCHAR AS payload
FROM (SELECT order_id, courier_id, status, ts FROM status_landed) AS event
