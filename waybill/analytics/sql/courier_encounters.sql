-- uses: courier_tracks
SELECT a.courier_id AS courier_a, b.courier_id AS courier_b, count(*) AS contacts,
       min(least(a.event_time, b.event_time)) AS first_at,
       max(least(a.event_time, b.event_time)) AS last_at
FROM courier_tracks AS a
JOIN courier_tracks AS b
    ON b.event_time BETWEEN a.event_time - INTERVAL 60 SECOND AND a.event_time + INTERVAL 60 SECOND
WHERE a.courier_id < b.courier_id
  AND 2 * 6371000 * asin(sqrt(least(1,
      sin(radians(b.lat - a.lat) / 2) ^ 2
      + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) <= 50
GROUP BY ALL
