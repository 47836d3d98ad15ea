-- uses: backfill_gps_events
SELECT * FROM backfill_gps_events
