-- uses: uploaded_lines
WITH named AS (
    SELECT file_path, generate_subscripts(lines[1], 1)::INT AS column_no,
           unnest(lines[1]) AS column_name, lines[2:] AS records
    FROM uploaded_lines
    WHERE contains(file_path, '/orders/')
), filled AS (
    SELECT *, [r[column_no] FOR r IN records IF r[column_no] IS NOT NULL] AS texts FROM named
)
SELECT file_path, column_no, column_name,
       CASE WHEN len(texts) = 0 THEN 'string'
            WHEN list_bool_and([t ~ '^[+-]?\d+$' AND try_cast(t AS INT) IS NOT NULL FOR t IN texts])
            THEN 'int'
            WHEN list_bool_and([t ~ '^[+-]?\d+$' AND try_cast(t AS BIGINT) IS NOT NULL
                                FOR t IN texts])
            THEN 'bigint'
            WHEN list_bool_and([t ~ '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$' FOR t IN texts])
            THEN 'double'
            WHEN list_bool_and([t ~ '^\d{4}-\d\d-\d\d([T ][\d:.]+(Z|[+-][\d:]+)?)?$'
                                AND try_cast(t AS TIMESTAMP) IS NOT NULL FOR t IN texts])
            THEN 'timestamp'
            WHEN list_bool_and([lower(t) IN ('true', 'false') FOR t IN texts]) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       len(texts) AS filled
FROM filled
