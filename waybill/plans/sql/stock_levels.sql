-- One row per inventory snapshot, item and warehouse.
-- uses: clean_inventory_files, numbered_snapshots
SELECT snapshot_no, snapshot_time, next_time, item_id, warehouse, category, stock_level
FROM clean_inventory_files JOIN numbered_snapshots USING (file_name)
WHERE dataset = 'inventory' AND item_id IS NOT NULL AND warehouse IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_no, item_id, warehouse
    ORDER BY last_update DESC NULLS LAST, stock_level DESC, category) = 1
