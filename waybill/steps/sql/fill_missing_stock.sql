SELECT stock_level,
       coalesce(try_cast(regexp_extract(stock_level, '^([+-]?\d+)(\.0+)?$', 1) AS INT), 0)
           AS on_hand
FROM inventory_landed
