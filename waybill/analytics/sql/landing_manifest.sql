WITH files AS (
    SELECT dataset, file_name,
           try_strptime(regexp_extract(file_name, '\d{8}_\d{6}'), '%Y%m%d_%H%M%S') AS file_time,
           count(*) AS row_count
    FROM (SELECT 'orders' AS dataset, file_name FROM orders_landed
          UNION ALL SELECT 'inventory', file_name FROM inventory_landed
          UNION ALL SELECT 'status', file_name FROM status_landed
          UNION ALL SELECT 'gps', file_name FROM gps_landed)
    GROUP BY dataset, file_name
)
SELECT *,
       row_number() OVER (PARTITION BY dataset ORDER BY file_time DESC NULLS LAST, file_name) = 1
           AS is_newest,
       CASE WHEN file_time IS NOT NULL
             AND file_name = min(file_name) OVER (PARTITION BY dataset, file_time)
            THEN dense_rank() OVER (PARTITION BY dataset ORDER BY file_time) END::INT AS snapshot_no
FROM files
