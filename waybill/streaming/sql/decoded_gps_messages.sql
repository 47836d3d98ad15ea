-- uses: checked_messages
SELECT message_id, publish_time, nullif(doc ->> 'courier_id', '') AS courier_id,
       try_cast((doc -> 'lat')::VARCHAR AS DOUBLE) AS lat,
       try_cast((doc -> 'lon')::VARCHAR AS DOUBLE) AS lon,
       nullif(doc ->> 'ts', '') AS ts, reason
FROM checked_messages
WHERE topic = 'gps'
