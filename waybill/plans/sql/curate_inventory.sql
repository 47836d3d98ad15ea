-- uses: clean_inventory_files, newest_files
SELECT * EXCLUDE (file_name)
FROM clean_inventory_files
WHERE file_name IN (SELECT file_name FROM newest_files WHERE dataset = 'inventory')
