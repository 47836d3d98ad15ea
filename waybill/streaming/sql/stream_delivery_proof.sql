-- uses: live_events, stream_curate_pings
SELECT e.message_id AS status_message_id, order_id, e.courier_id, ts,
       p.message_id AS gps_message_id, event_time, lat, lon
FROM live_events AS e
LEFT JOIN (FROM stream_curate_pings WHERE timely) AS p
    ON p.courier_id = e.courier_id
   AND event_time BETWEEN ts - INTERVAL 120 SECOND AND ts + INTERVAL 120 SECOND
WHERE e.timely AND status = 'delivered'
