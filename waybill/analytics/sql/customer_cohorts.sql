-- uses: curate_orders
SELECT cohort, ((week - cohort) // 7)::INT AS weeks_since, count(DISTINCT customer_id) AS customers,
       count(*) AS order_count, coalesce(sum(total_order_value), 0) AS order_value
FROM (SELECT *, date_trunc('week', order_ts)::DATE AS week,
             min(week) OVER (PARTITION BY customer_id) AS cohort
      FROM curate_orders
      WHERE status <> 'cancelled' AND customer_id IS NOT NULL AND order_ts IS NOT NULL)
GROUP BY cohort, weeks_since
