-- uses: parsed_events, parsed_pings, landing_manifest
SELECT dataset, ts::DATE AS event_date, count(*) AS row_count,
       count(*) FILTER (file_time::DATE > ts::DATE) AS next_day_rows,
       count(*) FILTER (file_time < ts) AS early_rows,
       avg(date_diff('second', ts, file_time)) AS mean_delay_s,
       max(date_diff('second', ts, file_time)) AS max_delay_s
FROM (SELECT 'status' AS dataset, file_name, ts FROM parsed_events
      UNION ALL SELECT 'gps', file_name, event_time FROM parsed_pings)
JOIN landing_manifest USING (dataset, file_name)
WHERE ts IS NOT NULL AND file_time IS NOT NULL
GROUP BY dataset, event_date
