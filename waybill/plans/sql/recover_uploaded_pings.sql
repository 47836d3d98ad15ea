-- uses: compact_gps_files, courier_tracks
SELECT courier_id, event_time, lat, lon, file_path
FROM compact_gps_files ANTI JOIN courier_tracks USING (courier_id, event_time)
WHERE courier_id IS NOT NULL AND event_time IS NOT NULL
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
QUALIFY row_number() OVER (PARTITION BY courier_id, event_time ORDER BY lat, lon, file_path) = 1
