-- uses: discount_offers
SELECT row_no, product_id, rate, new_price, demand, stock_gap, revenue, profit, revenue_change,
    CASE WHEN sold < 5000 THEN '呆滞' WHEN sold < 20000 THEN '正常' WHEN sold <= 50000 THEN '热销'
        ELSE '爆款' END AS hotness
FROM discount_offers WHERE is_chosen = 1
