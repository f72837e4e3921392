-- uses: dated_lines
WITH usual AS (
    FROM dated_lines WHERE qty > 0
    QUALIFY qty <= avg(qty) OVER () + 3 * coalesce(stddev_samp(qty) OVER (), 0)
), daily AS (
    SELECT product_id, order_date AS order_day, sum(qty)::BIGINT AS qty,
        sum(amount)::DOUBLE AS amount, count(DISTINCT customer_id) AS customers,
        count(DISTINCT order_id) AS orders, any_value(province ORDER BY row_no) AS province,
        any_value(sales_region ORDER BY row_no) AS sales_region
    FROM usual WHERE product_id IS NOT NULL GROUP BY 1, 2
)
SELECT *,
    if(sales_region IS NULL, avg(qty) OVER (), avg(qty) OVER (PARTITION BY sales_region))
        AS region_avg_qty,
    (month(order_day) IN (6, 11, 12))::INT AS is_promo_month,
    (day(order_day) <= 5)::INT AS is_month_start, (day(order_day) >= 25)::INT AS is_month_end,
    ['冬', '春', '夏', '秋', '冬'][month(order_day) // 3 + 1] AS season
FROM daily
