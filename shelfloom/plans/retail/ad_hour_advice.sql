-- uses: typed_orders
WITH hourly AS (
    SELECT order_hour::INT AS order_hour, count(row_no) AS orders,
        coalesce(sum(paid), 0)::DOUBLE AS paid, coalesce(sum(refund), 0)::DOUBLE AS refund
    FROM range(24) AS clock (order_hour)
    LEFT JOIN (FROM typed_orders WHERE paid > 0) ON hour(created_at) = order_hour
    GROUP BY order_hour
)
SELECT *, coalesce(refund / nullif(paid, 0), 0) AS refund_rate,
    coalesce(orders / nullif(sum(orders) OVER (), 0), 0) AS order_share,
    (row_number() OVER (ORDER BY orders DESC, order_hour) <= 3)::INT AS is_peak,
    (row_number() OVER (ORDER BY orders, order_hour) <= 6)::INT AS is_low,
    CASE WHEN is_peak = 1 THEN 100 WHEN order_share > 0.05 THEN 80 WHEN order_share < 0.02 THEN 50
        ELSE 70 END AS bid_pct
FROM hourly
