-- uses: product_daily_series
SELECT product_id, order_day,
    list_concat([0, 0, 0, 0, 0, 0, 0], list(qty) OVER earlier)[-7:] AS history_qty,
    list_concat([0, 0, 0, 0, 0, 0, 0], list(orders) OVER earlier)[-7:] AS history_orders,
    (count(*) OVER earlier)::INT AS history_length, qty AS target_qty
FROM product_daily_series
WINDOW earlier AS (
    PARTITION BY product_id ORDER BY order_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
