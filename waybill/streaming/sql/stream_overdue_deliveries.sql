-- uses: live_events
WITH used AS (
    FROM live_events WHERE timely AND order_id IS NOT NULL
), pickups AS (
    SELECT order_id, courier_id, ts AS picked_up_at, ts + INTERVAL 30 MINUTE AS deadline
    FROM used
    WHERE status = 'picked_up'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, courier_id) = 1
)
SELECT *
FROM pickups
WHERE deadline < (SELECT max(ts) FROM used)
  AND NOT EXISTS (
      FROM used
      WHERE used.order_id = pickups.order_id AND status IN ('delivered', 'cancelled')
        AND ts BETWEEN picked_up_at AND deadline)
