SELECT order_id, nullif(courier_id, '') AS courier_id, nullif(status, '') AS status,
       nullif(ts, '') AS ts
FROM status_landed
