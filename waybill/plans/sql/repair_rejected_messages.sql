-- uses: checked_messages
WITH rejected AS (
    SELECT DISTINCT topic, message_id, publish_time, try(decode(payload)) AS text,
           if(topic = 'status', ['order_id'], ['lat', 'lon']) AS numeric_fields,
           ['NULL', 'BIGINT', 'UBIGINT'] || if(topic = 'gps', ['DOUBLE'], []) AS allowed_types
    FROM checked_messages
    WHERE reason IS NOT NULL
), attempts AS (
    SELECT *, 'unwrapped' AS repair, regexp_extract(text, '(?s)^\s*\[(.*)\]\s*$', 1) AS payload
    FROM rejected
    UNION ALL
    SELECT *, 'double_quoted', replace(text, '''', '"')
    FROM rejected
    WHERE NOT regexp_matches(text, '["\\]')
    UNION ALL
    SELECT *, 'unquoted_numbers',
           regexp_replace(
               text, '("(?:' || array_to_string(numeric_fields, '|') || ')"\s*:\s*)"([-\d.]+)"',
               '\1\2', 'g')
    FROM rejected
)
SELECT topic, message_id, publish_time, repair, payload
FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM attempts)
WHERE json_type(doc) = 'OBJECT'
  AND list_has_all(allowed_types, [json_type(doc, name) FOR name IN numeric_fields])
