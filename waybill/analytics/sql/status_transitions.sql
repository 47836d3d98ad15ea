-- uses: backfill_status_events, status_ranks
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       avg(gap_s) AS mean_gap_s, max(gap_s) AS max_gap_s
FROM (SELECT order_id, lag(status) OVER timeline AS from_status, status AS to_status,
             date_diff('second', lag(ts) OVER timeline, ts) AS gap_s
      FROM (SELECT DISTINCT order_id, status, ts FROM backfill_status_events WHERE ts IS NOT NULL)
      JOIN status_ranks USING (status)
      WINDOW timeline AS (PARTITION BY order_id ORDER BY ts, status_rank))
GROUP BY ALL
