-- uses: delivery_routes
SELECT floor(start_lat * 100)::INT AS from_y, floor(start_lon * 100)::INT AS from_x,
       floor(end_lat * 100)::INT AS to_y, floor(end_lon * 100)::INT AS to_x,
       count(*) AS deliveries, count(DISTINCT courier_id) AS couriers,
       avg(delivery_s) AS mean_delivery_s
FROM delivery_routes
WHERE fixes >= 2
GROUP BY ALL
