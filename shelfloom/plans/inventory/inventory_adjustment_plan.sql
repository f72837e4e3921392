-- uses: stocked_items
WITH rated AS (
    SELECT product_id,
        CASE WHEN total_qty >= quantile_cont(total_qty, 0.75) OVER ()
                AND order_count >= quantile_cont(order_count, 0.75) OVER () THEN '热销'
            WHEN total_qty >= quantile_cont(total_qty, 0.5) OVER () THEN '正常'
            WHEN total_qty < quantile_cont(total_qty, 0.5) OVER () / 2 THEN '滞销预警' ELSE '呆滞'
        END AS hotness,
        30 * total_qty / 365 AS forecast_qty, 45 * total_qty / 365 AS safety_stock,
        greatest(0, safety_stock - stock) AS restock_qty,
        365 * stock / (total_qty + 365) AS turnover_days,
        CASE WHEN turnover_days > 180 THEN 1 WHEN turnover_days > 90 THEN 2
            WHEN turnover_days > 30 THEN 3 ELSE 4 END AS health_no
    FROM stocked_items
)
SELECT * EXCLUDE (health_no), ['库存积压', '库存偏高', '库存正常', '库存偏低'][health_no] AS health,
    (CASE hotness WHEN '热销' THEN [9, 9, 2, 1] WHEN '正常' THEN [5, 6, 10, 10]
        WHEN '滞销预警' THEN [3, 4, 7, 7] ELSE [8, 8, 8, 8] END)[health_no] AS action_priority,
    (action_priority IN (1, 3))::INT AS is_urgent
FROM rated
