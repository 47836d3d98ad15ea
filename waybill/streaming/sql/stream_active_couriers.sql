-- uses: stream_curate_pings
SELECT time_bucket(INTERVAL 10 MINUTE, event_time) - to_minutes(back) AS window_start,
       floor(lat * 10)::INT AS area_y, floor(lon * 10)::INT AS area_x,
       count(*) AS pings, count(DISTINCT courier_id) AS couriers
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM stream_curate_pings WHERE timely)
GROUP BY ALL
