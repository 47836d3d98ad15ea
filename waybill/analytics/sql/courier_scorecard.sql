-- uses: order_milestones, curate_orders, courier_tracks
WITH handled AS (
    SELECT courier_id, picked_up_at::DATE AS work_date, count(*) AS pickups,
           count(delivery_s) AS deliveries, avg(delivery_s) AS mean_delivery_s,
           sum(total_order_value) FILTER (delivery_s IS NOT NULL) AS delivered_value
    FROM order_milestones JOIN curate_orders USING (order_id)
    WHERE courier_id IS NOT NULL
    GROUP BY ALL
), ridden AS (
    SELECT courier_id, event_time::DATE AS work_date, sum(step_m) FILTER (plausible) AS distance_m,
           sum(step_s) FILTER (plausible) AS tracked_s
    FROM courier_tracks
    GROUP BY ALL
)
SELECT courier_id, work_date, coalesce(pickups, 0) AS pickups,
       coalesce(deliveries, 0) AS deliveries, mean_delivery_s,
       coalesce(delivered_value, 0)::DECIMAL(31, 2) AS delivered_value,
       coalesce(distance_m, 0) AS distance_m, coalesce(tracked_s, 0)::BIGINT AS tracked_s
FROM handled FULL JOIN ridden USING (courier_id, work_date)
