-- uses: clean_order_snapshots
SELECT order_id, customer_id, item_id, quantity, price, status, order_ts, note, total_order_value,
       min(snapshot_time) OVER (PARTITION BY order_id) AS first_seen,
       snapshot_time AS last_seen,
       next_time IS NOT NULL AS is_deleted
FROM clean_order_snapshots
QUALIFY snapshot_no = max(snapshot_no) OVER (PARTITION BY order_id)
