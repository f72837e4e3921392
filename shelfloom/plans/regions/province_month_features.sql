-- uses: dated_lines
WITH monthly AS (
    SELECT province, strftime(order_date, '%Y-%m') AS order_month, sum(qty)::BIGINT AS qty,
        sum(amount)::DOUBLE AS amount, count(DISTINCT customer_id) AS customers,
        count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products,
        (month(order_date) IN (6, 11, 12))::INT AS is_promo_month
    FROM dated_lines GROUP BY ALL
), all_time AS (
    SELECT province, sum(qty)::BIGINT AS province_qty, sum(amount)::DOUBLE AS province_amount,
        avg(qty) AS province_avg_qty, count(DISTINCT customer_id) AS province_customers,
        count(DISTINCT product_id) AS province_products
    FROM dated_lines GROUP BY province
)
SELECT *, qty / coalesce(nullif(province_qty, 0), 1) AS qty_share,
    lag(qty, 1, 0) OVER in_time AS prev_qty, lag(amount, 1, 0) OVER in_time AS prev_amount,
    coalesce(qty / nullif(prev_qty, 0) - 1, 0) AS qty_growth
FROM monthly JOIN all_time USING (province)
WINDOW in_time AS (PARTITION BY province ORDER BY order_month)
