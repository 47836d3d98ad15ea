-- uses: landing_manifest
SELECT dataset, file_name, snapshot_no, file_time AS snapshot_time,
       lead(file_time) OVER (PARTITION BY dataset ORDER BY snapshot_no) AS next_time
FROM landing_manifest
WHERE snapshot_no IS NOT NULL
