-- uses: dated_lines
WITH dealers AS (
    SELECT customer_id,
        ((SELECT max(order_date) FROM dated_lines) - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS frequency, sum(amount) AS monetary
    FROM dated_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
), ranked AS (
    SELECT *, count(*) OVER () AS n,
        100 * n - 50 * (rank() OVER by_r + count(*) OVER by_r) AS r,
        50 * (rank() OVER by_f + count(*) OVER by_f) AS f,
        50 * (rank() OVER by_m + count(*) OVER by_m) AS m,
        0.2 * r + 0.3 * f + 0.5 * m AS points
    FROM dealers
    WINDOW by_r AS (ORDER BY recency_days), by_f AS (ORDER BY frequency), by_m AS (ORDER BY monetary)
)
SELECT customer_id, recency_days, frequency, monetary::DOUBLE AS monetary, r / n AS r_pct,
    f / n AS f_pct, m / n AS m_pct, points::DOUBLE / n AS score,
    CASE WHEN points >= 80 * n THEN '优质客户' WHEN points >= 60 * n THEN '潜力客户'
        WHEN points >= 40 * n THEN '普通客户' WHEN points >= 20 * n THEN '待激活客户'
        ELSE '流失风险' END AS segment
FROM ranked
