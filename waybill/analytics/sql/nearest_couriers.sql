-- uses: delivery_routes, courier_tracks
WITH latest AS (
    SELECT order_id, t.courier_id, event_time AS fix_time,
           2 * 6371000 * asin(sqrt(least(1,
               sin(radians(lat - start_lat) / 2) ^ 2
               + cos(radians(start_lat)) * cos(radians(lat))
                 * sin(radians(lon - start_lon) / 2) ^ 2))) AS distance_m
    FROM delivery_routes AS r
    JOIN courier_tracks AS t
        ON event_time BETWEEN picked_up_at - INTERVAL 300 SECOND AND picked_up_at
    WHERE fixes > 0 AND t.courier_id <> r.courier_id
    QUALIFY event_time = max(event_time) OVER (PARTITION BY order_id, t.courier_id)
)
SELECT order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY distance_m, courier_id)::INT AS nearness,
       courier_id, fix_time, distance_m
FROM latest
WHERE distance_m <= 2000
QUALIFY nearness <= 3
