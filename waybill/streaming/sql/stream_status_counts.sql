-- uses: live_events
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, status, count(*) AS messages
FROM live_events
WHERE timely
GROUP BY ALL
