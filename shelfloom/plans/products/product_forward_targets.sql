-- uses: product_daily_series
SELECT product_id, order_day, qty, ln(1 + qty) AS log_qty,
    CASE WHEN len(ahead) >= 7 THEN list_sum(ahead[:7])::BIGINT END AS next_7,
    CASE WHEN len(ahead) >= 14 THEN list_sum(ahead[:14])::BIGINT END AS next_14,
    CASE WHEN len(ahead) >= 30 THEN list_sum(ahead)::BIGINT END AS next_30
FROM (
    SELECT *, list(qty) OVER (
        PARTITION BY product_id ORDER BY order_day ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING
    ) AS ahead
    FROM product_daily_series)
