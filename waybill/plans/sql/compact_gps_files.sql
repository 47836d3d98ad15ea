-- uses: uploaded_records
SELECT file_path, courier_id, lat, lon,
       CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d(\d\d)?)')
            THEN try_cast(ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time,
       event_time::DATE AS event_date
FROM (SELECT file_path, fields[list_position(header, 'courier_id')] AS courier_id,
             try_cast(fields[list_position(header, 'lat')] AS DOUBLE) AS lat,
             try_cast(fields[list_position(header, 'lon')] AS DOUBLE) AS lon,
             fields[list_position(header, 'ts')] AS ts
      FROM uploaded_records
      WHERE contains(file_path, '/gps/'))
