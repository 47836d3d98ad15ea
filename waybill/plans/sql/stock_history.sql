-- uses: stock_levels
SELECT item_id, warehouse, min(snapshot_time) AS valid_from,
       last(next_time ORDER BY snapshot_no) AS valid_to, category, stock_level,
       valid_to IS NULL AS is_current
FROM (SELECT *,
             snapshot_no - row_number() OVER (
                 PARTITION BY item_id, warehouse, category, stock_level ORDER BY snapshot_no) AS run
      FROM stock_levels)
GROUP BY item_id, warehouse, category, stock_level, run
