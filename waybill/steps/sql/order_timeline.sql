-- uses: parsed_events
SELECT * FROM parsed_events ORDER BY order_id NULLS FIRST, ts NULLS FIRST
