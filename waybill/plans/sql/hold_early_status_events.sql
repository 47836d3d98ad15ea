-- uses: parsed_events, clean_order_snapshots
WITH known AS (
    SELECT order_id, min(snapshot_time) AS known_at FROM clean_order_snapshots GROUP BY order_id
), landed AS (
    SELECT order_id, courier_id, status, ts,
           min(try_strptime(regexp_extract(file_name, '\d{8}_\d{6}'), '%Y%m%d_%H%M%S')) AS landed_at
    FROM parsed_events
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT landed.*,
       CASE WHEN known_at IS NULL THEN 'held'
            WHEN known_at <= landed_at THEN 'direct'
            ELSE 'released' END AS outcome,
       CASE WHEN known_at IS NOT NULL THEN greatest(landed_at, known_at) END AS admitted_at
FROM landed LEFT JOIN known USING (order_id)
WHERE landed_at IS NOT NULL
