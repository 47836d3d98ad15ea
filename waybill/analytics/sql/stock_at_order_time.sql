-- uses: item_stock, curate_orders, numbered_snapshots
SELECT order_id, item_id, quantity, order_ts, snapshot_time, on_hand,
       on_hand >= quantity AS in_stock
FROM (SELECT *,
             (SELECT max(n.snapshot_time)
              FROM numbered_snapshots AS n
              WHERE dataset = 'inventory' AND n.snapshot_time <= order_ts) AS snapshot_time
      FROM curate_orders)
LEFT JOIN item_stock USING (snapshot_time, item_id)
