-- uses: published_ping_fields
SELECT * FROM published_ping_fields
