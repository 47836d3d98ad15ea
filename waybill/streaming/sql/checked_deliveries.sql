-- Every delivery of every topic, with its JSON and the reason to reject it, if any.
SELECT topic, message_id, publish_time AT TIME ZONE 'UTC' AS publish_time, payload, doc,
       CASE WHEN octet_length(payload) = 0 THEN 'empty'
            WHEN text IS NULL THEN 'bad_utf8'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN topic = 'status'
             AND json_type(doc, 'order_id') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
            THEN 'bad_type'
            WHEN topic <> 'status'
             AND (json_type(doc, 'lat') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                  OR json_type(doc, 'lon') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
            THEN 'bad_type' END AS reason
FROM (SELECT *, try(decode(payload)) AS text, try_cast(text AS JSON) AS doc
      FROM (SELECT 'status' AS topic, * FROM status_messages
            UNION ALL SELECT 'gps', * FROM gps_messages
            UNION ALL SELECT 'tracker', * FROM tracker_messages))
