-- uses: live_events
SELECT to_json(event)::VARCHAR AS payload
FROM (SELECT order_id, courier_id, status, strftime(ts, '%Y-%m-%dT%H:%M:%SZ') AS ts
      FROM live_events JOIN status_messages USING (message_id)) AS event
