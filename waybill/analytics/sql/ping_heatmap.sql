-- uses: courier_tracks
SELECT floor(lat * 100)::INT AS cell_y, floor(lon * 100)::INT AS cell_x,
       hour(event_time)::INT AS hour_of_day, count(*) AS fixes,
       count(DISTINCT courier_id) AS couriers,
       sum(step_m) FILTER (plausible) / sum(step_s) FILTER (plausible) AS speed_mps
FROM courier_tracks
GROUP BY ALL
