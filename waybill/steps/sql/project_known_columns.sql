SELECT order_id, courier_id, status, ts FROM status_landed
