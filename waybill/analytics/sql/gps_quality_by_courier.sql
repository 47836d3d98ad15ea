-- uses: parsed_pings
SELECT courier_id, count(*) AS pings, count(*) FILTER (NOT on_globe) AS bad_coordinates,
       count(*) FILTER (lat = 0 AND lon = 0) AS at_origin,
       count(*) - count(event_time) AS bad_times,
       count(*) - count(DISTINCT (lat, lon, ts)) AS repeats
FROM parsed_pings
GROUP BY courier_id
