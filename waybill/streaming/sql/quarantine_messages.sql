-- uses: checked_messages
SELECT topic, message_id, publish_time, reason, payload, count(*) AS deliveries
FROM checked_messages
WHERE reason IS NOT NULL
GROUP BY ALL
