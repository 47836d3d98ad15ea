-- uses: parsed_pings
SELECT ts, event_time FROM parsed_pings
