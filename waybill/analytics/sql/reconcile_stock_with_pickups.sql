-- uses: numbered_snapshots, stock_positions, curate_orders, order_milestones
WITH periods AS (
    SELECT snapshot_time AS opens_at, next_time AS closes_at
    FROM numbered_snapshots
    WHERE dataset = 'inventory' AND next_time IS NOT NULL
), figures AS (
    SELECT closes_at, item_id, stock_level AS opening
    FROM periods JOIN stock_positions ON snapshot_time = opens_at
    UNION ALL BY NAME
    SELECT closes_at, item_id, stock_level AS closing
    FROM periods JOIN stock_positions ON snapshot_time = closes_at
    UNION ALL BY NAME
    SELECT closes_at, item_id, quantity
    FROM curate_orders JOIN order_milestones USING (order_id)
    JOIN periods ON picked_up_at > opens_at AND picked_up_at <= closes_at
    WHERE quantity > 0 AND item_id IS NOT NULL
)
SELECT *, closing - opening + shipped AS unexplained
FROM (SELECT closes_at AS snapshot_time, item_id, sum(opening)::BIGINT AS opening,
             sum(closing)::BIGINT AS closing, coalesce(sum(quantity), 0)::BIGINT AS shipped
      FROM figures
      GROUP BY closes_at, item_id)
