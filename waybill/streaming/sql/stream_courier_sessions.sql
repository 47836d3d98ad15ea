-- uses: stream_curate_pings
WITH gaps AS (
    SELECT courier_id, event_time,
           epoch(event_time - lag(event_time) OVER (PARTITION BY courier_id ORDER BY event_time))
               AS gap_s
    FROM stream_curate_pings
    WHERE timely
)
SELECT courier_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS pings
FROM (SELECT *,
             count(*) FILTER (gap_s > 600) OVER (PARTITION BY courier_id ORDER BY event_time)
                 AS session_no
      FROM gaps)
GROUP BY courier_id, session_no
