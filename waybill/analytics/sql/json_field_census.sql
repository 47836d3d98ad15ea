-- uses: checked_messages
WITH fields AS (
    SELECT dataset, doc, unnest(list_distinct(json_keys(doc))) AS field_name
    FROM (SELECT topic AS dataset, doc FROM checked_messages
          UNION ALL SELECT 'inventory', try_cast(doc AS JSON) FROM inventory_docs)
)
SELECT dataset, field_name,
       CASE WHEN json_type(doc, field_name) = 'VARCHAR' THEN 'string'
            WHEN json_type(doc, field_name) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(doc, field_name)) END AS json_type,
       count(*) AS records
FROM fields
GROUP BY ALL
