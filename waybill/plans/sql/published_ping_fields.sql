-- What the published GPS messages decode to; the spelling of their JSON is left open.
-- uses: parsed_pings
SELECT courier_id, lat::VARCHAR::DECIMAL(9, 6)::DOUBLE AS lat,
       lon::VARCHAR::DECIMAL(9, 6)::DOUBLE AS lon, strftime(event_time, '%Y-%m-%dT%H:%M:%SZ') AS ts
FROM parsed_pings
WHERE on_globe AND event_time IS NOT NULL
