-- uses: stocked_items, inventory_adjustment_plan
SELECT category, count(*) AS products, sum(stock)::BIGINT AS stock,
    sum(total_qty)::BIGINT AS total_qty, sum(forecast_qty) AS forecast_qty,
    sum(restock_qty) AS restock_qty, count(*) FILTER (hotness = '热销') AS hot_products,
    count(*) FILTER (hotness = '正常') AS normal_products,
    count(*) FILTER (hotness = '滞销预警') AS slow_products,
    count(*) FILTER (hotness = '呆滞') AS dead_products,
    365 * sum(stock) / (sum(total_qty) + 365) AS turnover_days,
    CASE WHEN hot_products > 0 AND turnover_days < 30 THEN '重点补货'
        WHEN dead_products > 0 AND turnover_days > 180 THEN '品类清仓'
        WHEN hot_products > 0 THEN '增加备货' WHEN dead_products > 0 THEN '减少备货'
        ELSE '维持现状' END AS strategy
FROM stocked_items
JOIN (SELECT * EXCLUDE (turnover_days) FROM inventory_adjustment_plan) USING (product_id)
GROUP BY category
