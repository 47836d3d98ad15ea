-- uses: courier_tracks
SELECT courier_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       date_diff('second', started_at, ended_at) AS duration_s, count(*) AS fixes,
       avg(lat) AS lat, avg(lon) AS lon
FROM (SELECT *,
             count(*) FILTER (step_s > 600 OR step_m > 50)
                 OVER (PARTITION BY courier_id ORDER BY event_time) AS place_no
      FROM courier_tracks)
GROUP BY courier_id, place_no
HAVING duration_s >= 300
