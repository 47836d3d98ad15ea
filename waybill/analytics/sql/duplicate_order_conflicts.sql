-- uses: newest_order_rows, curate_orders
SELECT order_id, count(*) AS row_count, count(DISTINCT r) AS versions,
       count(*) FILTER (lower(trim(status, ' ')) <> 'test') > 0
           AND NOT EXISTS (FROM curate_orders AS c WHERE c.order_id IS NOT DISTINCT FROM r.order_id)
           AS erased
FROM newest_order_rows AS r
GROUP BY order_id
HAVING count(*) > 1
