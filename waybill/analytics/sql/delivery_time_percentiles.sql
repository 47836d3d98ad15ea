-- uses: order_milestones
SELECT pickup_hour, len(sorted) AS deliveries, list_avg(sorted) AS mean_s,
       sorted[(50 * len(sorted) + 99) // 100] AS p50_s,
       sorted[(90 * len(sorted) + 99) // 100] AS p90_s,
       sorted[(99 * len(sorted) + 99) // 100] AS p99_s
FROM (SELECT hour(picked_up_at)::INT AS pickup_hour, list(delivery_s ORDER BY delivery_s) AS sorted
      FROM order_milestones
      WHERE delivery_s IS NOT NULL
      GROUP BY ALL)
