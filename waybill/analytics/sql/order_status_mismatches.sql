-- uses: curate_orders, order_milestones
SELECT order_id, status AS order_status, last_status AS event_status, last_ts AS event_ts,
       total_order_value
FROM curate_orders LEFT JOIN order_milestones USING (order_id)
WHERE order_id IS NOT NULL AND status IS DISTINCT FROM last_status
  AND (status IN ('delivered', 'cancelled') OR last_status IN ('delivered', 'cancelled'))
