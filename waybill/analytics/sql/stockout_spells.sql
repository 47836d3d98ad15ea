-- uses: item_stock, curate_orders
WITH spells AS (
    SELECT item_id, min(snapshot_time) AS started_at,
           last(next_time ORDER BY snapshot_no) AS ended_at, count(*) AS snapshots
    FROM (SELECT *,
                 snapshot_no - row_number() OVER (PARTITION BY item_id ORDER BY snapshot_no) AS run
          FROM item_stock
          WHERE on_hand = 0)
    GROUP BY item_id, run
)
SELECT *,
       (SELECT count(*)
        FROM curate_orders AS o
        WHERE o.item_id = spells.item_id
          AND order_ts >= started_at AND order_ts < coalesce(ended_at, 'infinity')) AS orders_hit
FROM spells
