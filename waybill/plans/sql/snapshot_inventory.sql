SELECT try_cast(regexp_extract(doc ->> 'item_id', '^([+-]?\d+)(\.0+)?$', 1) AS BIGINT) AS item_id,
       nullif(doc ->> 'name', '') AS name,
       nullif(doc ->> 'category', '') AS category,
       nullif(doc ->> 'warehouse', '') AS warehouse,
       try_cast(regexp_extract(doc ->> 'stock_level', '^([+-]?\d+)(\.0+)?$', 1) AS INT)
           AS stock_level,
       nullif(doc ->> 'last_update', '') AS last_update
FROM (SELECT try_cast(doc AS JSON) AS doc FROM inventory_docs)
WHERE json_type(doc) = 'OBJECT'
