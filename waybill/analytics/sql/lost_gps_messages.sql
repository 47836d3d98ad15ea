-- uses: decoded_gps_messages, landing_manifest
SELECT DISTINCT message_id, publish_time, courier_id, ts
FROM decoded_gps_messages AS m
ANTI JOIN gps_landed AS l
    ON l.courier_id IS NOT DISTINCT FROM m.courier_id AND l.ts IS NOT DISTINCT FROM m.ts
WHERE reason IS NULL
  AND publish_time <= (
      SELECT coalesce(max(file_time), 'infinity') FROM landing_manifest WHERE dataset = 'gps')
