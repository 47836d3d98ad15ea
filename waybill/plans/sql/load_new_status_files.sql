-- uses: parsed_events
SELECT order_id, courier_id, status, ts, count(*) AS copies, min(file_name) AS first_file
FROM parsed_events
WHERE order_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
