-- uses: market_lines, province_market_stats, category_market_stats
WITH monthly AS (
    SELECT province, category, month(order_date)::INT AS month_no, sum(qty)::BIGINT AS qty,
        sum(amount)::DOUBLE AS amount, count(DISTINCT order_id) AS orders,
        count(DISTINCT customer_id) AS customers, avg(list_price)::DOUBLE AS avg_list_price
    FROM market_lines GROUP BY ALL
)
SELECT m.*, p.penetration * c.penetration AS match_score,
    m.avg_list_price / nullif(p.amount * p.orders, 0) AS price_match,
    m.qty / greatest(m.customers, 1) AS qty_per_customer,
    (month_no IN (6, 7, 8, 11, 12))::INT AS is_peak_season,
    (month_no IN (6, 11, 12))::INT AS is_promo_season
FROM monthly AS m
JOIN province_market_stats AS p USING (province) JOIN category_market_stats AS c USING (category)
