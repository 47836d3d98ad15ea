-- uses: ingest_gps_stream
SELECT ts, event_time FROM ingest_gps_stream
