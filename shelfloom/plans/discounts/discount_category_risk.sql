-- uses: discount_offers
SELECT subcategory, count(*) AS products, count(*) FILTER (stock_gap > 0) AS short_products,
    sum(stock)::BIGINT AS stock, sum(demand) AS demand, sum(revenue) AS revenue,
    sum(profit) AS profit, sum(price * stock * 0.5)::DOUBLE AS list_revenue,
    avg(margin) AS avg_margin, sum(wanted)::DOUBLE / nullif(365 * sum(stock), 0) AS turnover,
    CASE WHEN turnover IS NULL OR turnover > 2 THEN '高危' WHEN turnover > 0.5 THEN '正常'
        ELSE '积压' END AS risk
FROM discount_offers WHERE is_chosen = 1 AND subcategory IS NOT NULL GROUP BY subcategory
