SELECT message_id, publish_time AT TIME ZONE 'UTC' AS publish_time, payload FROM status_messages
