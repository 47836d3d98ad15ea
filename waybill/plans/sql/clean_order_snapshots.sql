-- uses: clean_order_files, numbered_snapshots
SELECT * EXCLUDE (file_name, dataset)
FROM clean_order_files JOIN numbered_snapshots USING (file_name)
WHERE dataset = 'orders' AND order_id IS NOT NULL
