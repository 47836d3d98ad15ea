-- uses: parsed_pings
WITH fixes AS (
    SELECT courier_id, event_time, lat, lon
    FROM parsed_pings
    WHERE on_globe AND courier_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY courier_id, event_time ORDER BY lat, lon) = 1
)
SELECT *, date_diff('second', lag(event_time) OVER track, event_time) AS step_s,
       2 * 6371000 * asin(sqrt(
           sin(radians(lat - lag(lat) OVER track) / 2) ^ 2
           + cos(radians(lag(lat) OVER track)) * cos(radians(lat))
             * sin(radians(lon - lag(lon) OVER track) / 2) ^ 2)) AS step_m,
       coalesce(step_s <= 600 AND step_m <= 40 * step_s, false) AS plausible
FROM fixes
WINDOW track AS (PARTITION BY courier_id ORDER BY event_time)
