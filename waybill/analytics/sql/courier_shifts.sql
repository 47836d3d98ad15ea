-- uses: courier_tracks
SELECT courier_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS fixes,
       coalesce(sum(step_m) FILTER (plausible), 0) AS distance_m,
       coalesce(max(step_s) FILTER (step_s <= 1800), 0) AS longest_gap_s,
       count(*) FILTER (step_s <= 1800 AND step_m > 40 * step_s) AS jumps
FROM (SELECT *,
             count(*) FILTER (step_s > 1800) OVER (PARTITION BY courier_id ORDER BY event_time)
                 AS shift_no
      FROM courier_tracks)
GROUP BY courier_id, shift_no
