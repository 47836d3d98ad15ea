-- uses: live_events, status_ranks
SELECT order_id, status, ts, courier_id, min(ts) OVER (PARTITION BY order_id) AS first_ts
FROM live_events JOIN status_ranks USING (status)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY ts DESC, status_rank DESC, message_id DESC) = 1
