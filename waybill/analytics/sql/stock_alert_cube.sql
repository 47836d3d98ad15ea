-- uses: curate_inventory
SELECT ['both', 'warehouse', 'category', 'total'][grouping(warehouse, category) + 1] AS grain,
       warehouse, category, count(*) AS listings, count(DISTINCT item_id) AS distinct_items,
       count(*) FILTER (stock_alert_flag) AS alerts, coalesce(sum(stock_level), 0)::BIGINT AS units
FROM curate_inventory
GROUP BY CUBE (warehouse, category)
