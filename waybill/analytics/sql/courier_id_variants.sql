SELECT courier_id,
       first(courier_id) OVER (
           PARTITION BY lower(trim(courier_id, ' '))
           ORDER BY count(*) DESC, courier_id) AS usual_id,
       count(*) FILTER (is_ping) AS pings, count(*) FILTER (NOT is_ping) AS events
FROM (SELECT courier_id, true AS is_ping FROM gps_landed
      UNION ALL SELECT courier_id, false FROM status_landed)
GROUP BY courier_id
QUALIFY courier_id <> usual_id
