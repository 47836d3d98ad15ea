-- uses: decoded_gps_messages
SELECT DISTINCT message_id, publish_time, courier_id, lat, lon,
       try_cast(ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_time,
       abs(epoch_us(event_time) - epoch_us(publish_time)) <= 3600e6 AS timely
FROM decoded_gps_messages
WHERE reason IS NULL AND courier_id IS NOT NULL
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  AND regexp_full_match(ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d(\d\d)?)')
  AND event_time IS NOT NULL
