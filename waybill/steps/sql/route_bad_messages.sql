-- uses: checked_messages
SELECT topic, message_id, publish_time, reason, payload
FROM checked_messages
WHERE topic = 'status' AND reason IS NOT NULL
