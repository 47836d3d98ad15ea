-- uses: checked_deliveries
WITH timed AS (
    SELECT DISTINCT topic, message_id, nullif(doc ->> 'courier_id', '') AS courier_id, publish_time,
           try_cast(doc ->> 'ts' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_time
    FROM checked_deliveries
    WHERE reason IS NULL AND courier_id IS NOT NULL AND event_time IS NOT NULL
      AND regexp_full_match(doc ->> 'ts', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d(\d\d)?)')
), leads AS (
    SELECT *, publish_time::DATE AS day, epoch_us(event_time) - epoch_us(publish_time) AS lead_us
    FROM timed
), medians AS (
    SELECT courier_id, day, list(lead_us ORDER BY lead_us)[count(*) // 2 + 1] AS median_us
    FROM leads
    GROUP BY courier_id, day
), offsets AS (
    SELECT courier_id, day, count(*) FILTER (abs(lead_us - median_us) <= 5e6) AS agreeing,
           CASE WHEN agreeing >= 5 AND 2 * agreeing > count(*)
                THEN ceil(median_us / 1e6)::BIGINT END AS offset_s
    FROM leads JOIN medians USING (courier_id, day)
    GROUP BY courier_id, day, median_us
)
SELECT topic, message_id, courier_id, publish_time, event_time, offset_s,
       make_timestamp(least(epoch_us(event_time) - 1000000 * coalesce(offset_s, 0),
                            epoch_us(publish_time))) AS corrected_time
FROM leads JOIN offsets USING (courier_id, day)
