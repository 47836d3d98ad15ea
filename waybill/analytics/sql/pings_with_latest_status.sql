-- uses: parsed_pings, backfill_status_events, status_ranks
SELECT p.courier_id, lat, lon, event_time, order_id, status, e.ts
FROM (SELECT *, row_number() OVER () AS ping_no FROM parsed_pings WHERE on_globe) AS p
LEFT JOIN (FROM backfill_status_events JOIN status_ranks USING (status)) AS e
    ON e.courier_id = p.courier_id AND e.ts <= event_time
QUALIFY row_number() OVER (
    PARTITION BY ping_no ORDER BY e.ts DESC, order_id DESC, status_rank DESC) = 1
