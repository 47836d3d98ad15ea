-- uses: decoded_gps_messages
SELECT courier_id, lat, lon, ts,
       CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
            THEN try_cast(ts AS TIMESTAMP)
            WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time
FROM decoded_gps_messages
