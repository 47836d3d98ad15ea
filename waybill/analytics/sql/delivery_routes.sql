-- uses: order_milestones, courier_tracks
WITH routes AS (
    SELECT order_id, m.courier_id, picked_up_at, delivery_s, count(event_time) AS fixes,
           coalesce(list_sum(list(if(plausible, step_m, 0) ORDER BY event_time)[2:]), 0) AS path_m,
           arg_min(lat, event_time) AS start_lat, arg_min(lon, event_time) AS start_lon,
           arg_max(lat, event_time) AS end_lat, arg_max(lon, event_time) AS end_lon
    FROM order_milestones AS m
    LEFT JOIN courier_tracks AS t
        ON t.courier_id = m.courier_id AND event_time BETWEEN picked_up_at AND delivered_at
    WHERE m.courier_id IS NOT NULL AND delivery_s IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, courier_id, picked_up_at, delivery_s, fixes, path_m,
       2 * 6371000 * asin(sqrt(
           sin(radians(end_lat - start_lat) / 2) ^ 2
           + cos(radians(start_lat)) * cos(radians(end_lat))
             * sin(radians(end_lon - start_lon) / 2) ^ 2)) AS direct_m,
       start_lat, start_lon, end_lat, end_lon
FROM routes
