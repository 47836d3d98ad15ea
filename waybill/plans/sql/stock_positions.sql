-- uses: stock_levels
SELECT b.snapshot_time, b.item_id, b.warehouse, b.category, b.stock_level,
       b.stock_level::BIGINT - a.stock_level AS stock_change
FROM stock_levels AS b
LEFT JOIN stock_levels AS a
    ON a.item_id = b.item_id AND a.warehouse = b.warehouse AND a.snapshot_no + 1 = b.snapshot_no
