-- uses: event_words
SELECT status, coalesce(meaning, 'unknown') AS canonical
FROM status_landed LEFT JOIN event_words ON word = lower(trim(status, ' '))
