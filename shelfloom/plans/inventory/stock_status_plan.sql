-- uses: stocked_items
WITH spread AS (
    SELECT *, channel = 'online' AS online,
        if(online, 60, greatest(60, last_sold - DATE '2025-04-01' + 1)) AS span,
        10 * total_qty // span AS whole, 2 * (10 * total_qty % span) AS twice_rest,
        whole + (twice_rest > span OR (twice_rest = span AND whole % 2 = 1))::INT AS tenths
    FROM stocked_items
)
SELECT product_id, channel, stock, tenths / 10 AS daily_demand,
    if(online, greatest(2, tenths * 14 // 10),
        greatest(3, tenths * if(stock < 3 * greatest(tenths, 10), 7, 21) // 10)) AS safety_stock,
    greatest(0, 10 * (stock - safety_stock) // greatest(tenths, 1)) AS depletion_days,
    CASE WHEN stock <= 0 THEN '已断货' WHEN stock <= safety_stock THEN '告急'
        WHEN depletion_days <= 7 THEN '偏低' WHEN depletion_days <= 30 THEN '正常' ELSE '充足'
    END AS status,
    CASE WHEN stock <= safety_stock THEN tenths * if(online, 45, 60) // 10 + safety_stock - stock
        WHEN depletion_days <= 14 THEN tenths * if(online, 2, 3) ELSE 0 END AS restock_qty
FROM spread
