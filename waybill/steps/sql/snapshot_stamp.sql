SELECT message_id, strftime(publish_time AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS stamp
FROM status_messages
