-- uses: stock_levels
WITH listings AS (
    SELECT *, sum(greatest(stock_level, 0)) OVER item // count(*) OVER item AS mean
    FROM stock_levels
    WHERE next_time IS NULL
    WINDOW item AS (PARTITION BY item_id)
), offers AS (
    SELECT item_id, warehouse, stock_level - mean AS size,
           sum(size) OVER (PARTITION BY item_id ORDER BY size DESC, warehouse) AS upto
    FROM listings
    WHERE stock_level > mean
), needs AS (
    SELECT item_id, warehouse, mean AS size,
           sum(size) OVER (PARTITION BY item_id ORDER BY warehouse) AS upto
    FROM listings
    WHERE stock_level <= 0
)
SELECT item_id, o.warehouse AS from_warehouse, n.warehouse AS to_warehouse,
       (least(o.upto, n.upto) - greatest(o.upto - o.size, n.upto - n.size))::BIGINT AS units
FROM offers AS o JOIN needs AS n USING (item_id)
WHERE units > 0
