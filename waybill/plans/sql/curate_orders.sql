-- uses: clean_order_files, newest_files
SELECT * EXCLUDE (file_name)
FROM clean_order_files
WHERE file_name IN (SELECT file_name FROM newest_files WHERE dataset = 'orders')
