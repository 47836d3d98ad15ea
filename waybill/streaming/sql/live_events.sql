-- Each accepted status message with a readable time, once.
-- uses: accepted_status_messages, event_words
SELECT *, abs(epoch_us(ts) - epoch_us(publish_time)) <= 3600e6 AS timely
FROM (SELECT DISTINCT message_id, publish_time, order_id, courier_id,
             coalesce(meaning, 'unknown') AS status,
             try_cast(ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts
      FROM accepted_status_messages AS m LEFT JOIN event_words ON word = lower(trim(status, ' '))
      WHERE regexp_full_match(m.ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d(\d\d)?)'))
WHERE ts IS NOT NULL
