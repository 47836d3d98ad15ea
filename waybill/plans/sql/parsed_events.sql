-- Every landed status event, with its canonical status and its time read strictly.
-- uses: event_words
SELECT order_id, courier_id, coalesce(meaning, 'unknown') AS status,
       CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d(\d\d)?)')
            THEN try_cast(ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
       file_name
FROM status_landed LEFT JOIN event_words ON word = lower(trim(status, ' '))
