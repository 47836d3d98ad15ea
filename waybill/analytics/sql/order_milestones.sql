-- uses: backfill_status_events, status_ranks
SELECT order_id,
       first(courier_id ORDER BY ts, courier_id) FILTER (status = 'picked_up') AS courier_id,
       min(ts) FILTER (status = 'picked_up') AS picked_up_at,
       min(ts) FILTER (status = 'in_transit') AS in_transit_at,
       min(ts) FILTER (status = 'delivered') AS delivered_at,
       min(ts) FILTER (status = 'cancelled') AS cancelled_at,
       last(status ORDER BY ts, status_rank) AS last_status,
       max(ts) AS last_ts,
       CASE WHEN delivered_at >= picked_up_at
            THEN date_diff('second', picked_up_at, delivered_at) END AS delivery_s
FROM backfill_status_events JOIN status_ranks USING (status)
WHERE ts IS NOT NULL
GROUP BY order_id
