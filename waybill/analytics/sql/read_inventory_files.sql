-- uses: uploaded_records
SELECT file_path,
       try_cast(regexp_extract(fields[list_position(header, 'item_id')], '^([+-]?\d+)(\.0+)?$', 1)
                AS BIGINT) AS item_id,
       fields[list_position(header, 'name')] AS name,
       fields[list_position(header, 'category')] AS category,
       fields[list_position(header, 'warehouse')] AS warehouse,
       try_cast(regexp_extract(fields[list_position(header, 'stock_level')],
                               '^([+-]?\d+)(\.0+)?$', 1) AS INT) AS stock_level,
       fields[list_position(header, 'last_update')] AS last_update
FROM uploaded_records
WHERE contains(file_path, '/inventory/')
