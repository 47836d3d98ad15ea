SELECT item_id,
       array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(name, ' ')), ' ')], ' ')
           AS name,
       array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(category, ' ')), ' ')], ' ')
           AS category,
       warehouse,
       level AS stock_level,
       CASE WHEN regexp_full_match(last_update, ' *\d\d-\d\d-\d{4} \d\d:\d\d *')
            THEN strftime(try_strptime(trim(last_update), '%d-%m-%Y %H:%M'), '%Y-%m-%dT%H:%M:%S')
       END AS last_update,
       level = 0 AS stock_alert_flag,
       file_name
FROM (SELECT *,
             coalesce(try_cast(regexp_extract(stock_level, '^([+-]?\d+)(\.0+)?$', 1) AS INT), 0)
                 AS level
      FROM inventory_landed)
