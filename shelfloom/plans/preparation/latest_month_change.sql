-- uses: monthly_channel_sales
SELECT measure, order_month, value, lag(order_month) OVER series AS prev_month,
    lag(value) OVER series AS prev_value, value / nullif(prev_value, 0) - 1 AS growth
FROM (
    SELECT order_month, unnest(['amount', 'qty', 'orders', 'customers']) AS measure,
        unnest([amount, qty, orders, customers]) AS value
    FROM monthly_channel_sales)
WINDOW series AS (PARTITION BY measure ORDER BY order_month)
QUALIFY lead(order_month) OVER series IS NULL
