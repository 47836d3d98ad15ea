-- uses: courier_tracks
WITH steps AS (
    SELECT *, lag(t) OVER (PARTITION BY courier_id ORDER BY event_time) AS origin
    FROM courier_tracks AS t
    QUALIFY plausible
), minutes AS (
    SELECT *,
           unnest(range(date_trunc('minute', origin.event_time) + INTERVAL 1 MINUTE, event_time,
                        INTERVAL 1 MINUTE)) AS minute_time
    FROM steps
)
SELECT courier_id, minute_time,
       origin.lat + (lat - origin.lat) * (epoch(minute_time - origin.event_time) / step_s) AS lat,
       origin.lon + (lon - origin.lon) * (epoch(minute_time - origin.event_time) / step_s) AS lon,
       true AS interpolated
FROM minutes
UNION ALL
SELECT courier_id, event_time, lat, lon, false FROM courier_tracks WHERE second(event_time) = 0
