-- uses: stock_levels
SELECT snapshot_no, snapshot_time, next_time, item_id,
       coalesce(sum(stock_level) FILTER (stock_level > 0), 0)::BIGINT AS on_hand
FROM stock_levels
GROUP BY ALL
