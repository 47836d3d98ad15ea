-- uses: courier_shifts, courier_tracks, order_milestones
WITH trips AS (
    SELECT courier_id, picked_up_at, least(delivered_at, cancelled_at) AS closed_at
    FROM order_milestones
), cuts AS (
    SELECT courier_id, started_at, unnest([started_at, ended_at]) AS cut FROM courier_shifts
    UNION
    SELECT courier_id, started_at, cut
    FROM courier_shifts
    JOIN (SELECT courier_id, unnest([picked_up_at, closed_at]) AS cut FROM trips) USING (courier_id)
    WHERE cut BETWEEN started_at AND ended_at
), spans AS (
    SELECT courier_id, started_at,
           date_diff('second', cut, lead(cut) OVER (PARTITION BY courier_id, started_at ORDER BY cut))
               AS span_s,
           (SELECT count(*) FROM trips
            WHERE trips.courier_id = cuts.courier_id AND picked_up_at <= cut AND cut < closed_at)
               AS on_board
    FROM cuts
), times AS (
    SELECT courier_id, started_at,
           coalesce(sum(span_s) FILTER (on_board = 0), 0)::BIGINT AS empty_s,
           coalesce(sum(span_s) FILTER (on_board = 1), 0)::BIGINT AS single_s,
           coalesce(sum(span_s) FILTER (on_board > 1), 0)::BIGINT AS stacked_s
    FROM spans
    GROUP BY courier_id, started_at
), fixes AS (
    SELECT *, EXISTS (FROM trips
                      WHERE trips.courier_id = courier_tracks.courier_id
                        AND picked_up_at <= event_time AND event_time < closed_at) AS is_loaded
    FROM courier_tracks
)
SELECT courier_id, started_at, ended_at, empty_s, single_s, stacked_s,
       coalesce(sum(step_m) FILTER (plausible AND NOT is_loaded), 0) AS empty_m,
       coalesce(sum(step_m) FILTER (plausible AND is_loaded), 0) AS loaded_m
FROM courier_shifts JOIN times USING (courier_id, started_at) JOIN fixes USING (courier_id)
WHERE event_time BETWEEN started_at AND ended_at
GROUP BY ALL
