-- uses: clean_order_snapshots
SELECT coalesce(b.snapshot_time, a.next_time) AS snapshot_time,
       coalesce(b.order_id, a.order_id) AS order_id,
       CASE WHEN a.order_id IS NULL THEN 'inserted' WHEN b.order_id IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       a.status AS old_status, b.status AS new_status,
       a.total_order_value AS old_value, b.total_order_value AS new_value
FROM (FROM clean_order_snapshots WHERE next_time IS NOT NULL) AS a
FULL JOIN (FROM clean_order_snapshots WHERE snapshot_no > 1) AS b
    ON a.order_id = b.order_id AND a.snapshot_no + 1 = b.snapshot_no
WHERE (a.customer_id, a.item_id, a.quantity, a.price, a.status, a.order_ts, a.note) IS DISTINCT FROM
      (b.customer_id, b.item_id, b.quantity, b.price, b.status, b.order_ts, b.note)
