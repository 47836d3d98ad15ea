-- uses: curate_orders
SELECT CASE grouping(order_date, status) WHEN 0 THEN 'day_status' WHEN 1 THEN 'day'
            ELSE 'total' END AS grain,
       order_date, status, count(*) AS order_count,
       count(*) - count(total_order_value) AS unvalued,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(total_order_value), 0)::DECIMAL(31, 2) AS order_value
FROM (SELECT *, order_ts::DATE AS order_date FROM curate_orders)
GROUP BY ROLLUP (order_date, status)
