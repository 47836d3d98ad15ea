-- Every landed order row, with its time read leniently.
SELECT *,
       CASE WHEN regexp_full_match(order_ts, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
            THEN try_cast(order_ts AS TIMESTAMP)
            WHEN regexp_full_match(order_ts, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(order_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS placed_at
FROM orders_landed
