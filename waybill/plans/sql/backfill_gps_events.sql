-- uses: parsed_pings, backfill_status_events
SELECT courier_id, lat, lon, event_time, order_id, status, e.ts
FROM parsed_pings LEFT JOIN backfill_status_events AS e USING (courier_id)
WHERE on_globe
