WITH declared(dataset, expected) AS (VALUES
    ('orders', 'order_id,customer_id,item_id,quantity,price,status,order_ts,note'),
    ('inventory', 'item_id,name,category,warehouse,stock_level,last_update'),
    ('status', 'order_id,courier_id,status,ts'),
    ('gps', 'courier_id,lat,lon,ts')
), headers AS (
    SELECT split_part(file_path, '/', 2) AS dataset,
           regexp_split_to_array(body, '\r?\n')[1] AS header,
           count(*) AS files, min(file_path) AS first_path
    FROM csv_files
    WHERE ends_with(file_path, '.csv') AND body <> ''
    GROUP BY ALL
)
SELECT headers.*,
       len([c FOR c IN split(expected, ',') IF c NOT IN split(header, ',')])::INT
           AS missing_columns,
       len([c FOR c IN split(header, ',') IF c NOT IN split(expected, ',')])::INT AS extra_columns,
       starts_with(header || ',', expected || ',') AS safe_by_position
FROM headers JOIN declared USING (dataset)
