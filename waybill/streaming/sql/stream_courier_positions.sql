-- uses: stream_curate_pings
SELECT courier_id, event_time, lat, lon,
       max(publish_time) OVER (PARTITION BY courier_id) AS last_heard
FROM stream_curate_pings
QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY event_time DESC, message_id DESC) = 1
