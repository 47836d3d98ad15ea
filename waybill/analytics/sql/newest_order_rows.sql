-- uses: newest_files
SELECT * EXCLUDE (file_name)
FROM orders_landed
WHERE file_name IN (SELECT file_name FROM newest_files WHERE dataset = 'orders')
