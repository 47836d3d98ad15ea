-- uses: backfill_status_events, courier_tracks
SELECT order_id, e.courier_id, status, ts, event_time AS fix_time, lat, lon
FROM backfill_status_events AS e
LEFT JOIN courier_tracks AS t
    ON t.courier_id = e.courier_id
   AND event_time BETWEEN ts - INTERVAL 300 SECOND AND ts + INTERVAL 300 SECOND
QUALIFY row_number() OVER (
    PARTITION BY order_id, e.courier_id, status, ts
    ORDER BY abs(date_diff('second', ts, event_time)), event_time) = 1
