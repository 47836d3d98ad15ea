-- uses: live_events, stream_curate_pings
WITH used AS (
    FROM live_events WHERE timely AND order_id IS NOT NULL
), pickups AS (
    SELECT order_id, courier_id, ts AS picked_up_at
    FROM used
    WHERE status = 'picked_up'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, courier_id) = 1
), trips AS (
    SELECT *, (SELECT min(ts) FROM used
               WHERE used.order_id = pickups.order_id AND status IN ('delivered', 'cancelled')
                 AND ts >= picked_up_at) AS closed_at
    FROM pickups
)
SELECT trips.*, count(message_id) OVER (PARTITION BY order_id) AS pings, event_time, lat, lon
FROM trips
LEFT JOIN stream_curate_pings AS heard
    ON timely AND heard.courier_id = trips.courier_id
   AND event_time >= picked_up_at AND (closed_at IS NULL OR event_time <= closed_at)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, message_id DESC) = 1
