-- uses: product_daily_series
SELECT product_id, order_day, qty,
    lag(qty, 1, 0) OVER series AS lag_1, lag(qty, 3, 0) OVER series AS lag_3,
    lag(qty, 7, 0) OVER series AS lag_7, lag(qty, 14, 0) OVER series AS lag_14,
    lag(qty, 21, 0) OVER series AS lag_21, lag(qty, 30, 0) OVER series AS lag_30,
    avg(qty) OVER (series ROWS 6 PRECEDING) AS avg_7,
    avg(qty) OVER (series ROWS 13 PRECEDING) AS avg_14,
    avg(qty) OVER (series ROWS 29 PRECEDING) AS avg_30,
    coalesce(stddev_samp(qty) OVER (series ROWS 6 PRECEDING), 0) AS std_7,
    coalesce(qty / nullif(lag_1, 0) - 1, 0) AS growth, (qty - avg_7) / avg_7 AS deviation,
    (row_number() OVER series)::INT AS day_no, (sum(qty) OVER series)::BIGINT AS cum_qty,
    cum_qty / day_no AS running_avg
FROM product_daily_series WINDOW series AS (PARTITION BY product_id ORDER BY order_day)
