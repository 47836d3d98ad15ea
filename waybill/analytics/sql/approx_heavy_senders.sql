SELECT courier_id, count(*) AS pings
FROM gps_landed
WHERE courier_id IS NOT NULL
GROUP BY courier_id
QUALIFY 1000 * pings > sum(pings) OVER ()
