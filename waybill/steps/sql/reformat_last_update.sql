SELECT last_update,
       CASE WHEN regexp_full_match(last_update, ' *\d\d-\d\d-\d{4} \d\d:\d\d *')
            THEN strftime(try_strptime(trim(last_update), '%d-%m-%Y %H:%M'), '%Y-%m-%dT%H:%M:%S')
       END AS iso_text
FROM inventory_landed
