-- uses: catalogued_lines
WITH products AS (
    SELECT product_id, category, subcategory, count(*) AS line_count,
        sum(qty)::BIGINT AS total_qty, avg(qty) AS avg_qty, sum(amount)::DOUBLE AS total_amount,
        avg(amount)::DOUBLE AS avg_amount,
        total_amount / coalesce(nullif(total_qty, 0), 1) AS avg_unit_price,
        min(order_date) AS first_day, max(order_date) AS last_day,
        count(DISTINCT order_id) AS orders, count(DISTINCT province) AS provinces,
        count(DISTINCT customer_id) AS customers,
        sum(if(order_date >= today - 30, qty, 0))::BIGINT AS qty_30,
        sum(if(order_date >= today - 60, qty, 0))::BIGINT AS qty_60,
        sum(if(order_date >= today - 90, qty, 0))::BIGINT AS qty_90,
        (today - last_day)::INT AS idle_days, qty_30 / coalesce(nullif(qty_90, 0), 1) AS trend
    FROM (SELECT *, max(order_date) OVER () AS today FROM catalogued_lines)
    WHERE product_id IS NOT NULL GROUP BY product_id, category, subcategory, today
)
SELECT *,
    (total_qty >= quantile_cont(total_qty, 0.75) OVER ())::INT
        + (total_qty >= quantile_cont(total_qty, 0.5) OVER ())::INT
        - (total_qty < quantile_cont(total_qty, 0.25) OVER ())::INT
        + (line_count >= quantile_cont(line_count, 0.75) OVER ())::INT
        + (line_count >= quantile_cont(line_count, 0.5) OVER ())::INT AS score,
    CASE WHEN score >= 3 THEN '热销' WHEN score >= 1 THEN '正常' ELSE '滞销预警' END AS hotness,
    (idle_days > 60)::INT AS is_dormant
FROM products
