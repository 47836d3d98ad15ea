-- uses: order_milestones
SELECT mark_time, count(*) AS deliveries, count(DISTINCT courier_id) AS couriers
FROM (SELECT courier_id, picked_up_at,
             unnest(range(time_bucket(INTERVAL 15 MINUTE, picked_up_at),
                          least(delivered_at, cancelled_at), INTERVAL 15 MINUTE)) AS mark_time
      FROM order_milestones)
WHERE mark_time >= picked_up_at
GROUP BY mark_time
