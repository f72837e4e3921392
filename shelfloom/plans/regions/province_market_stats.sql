-- uses: market_lines
SELECT province, sum(qty)::BIGINT AS qty, sum(amount)::DOUBLE AS amount,
    count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
    count(DISTINCT product_id) AS products, count(DISTINCT category) AS categories,
    sum(amount)::DOUBLE / max(sum(amount)) OVER () AS activity,
    categories / (SELECT nullif(count(DISTINCT category), 0) FROM market_lines) AS penetration
FROM market_lines GROUP BY province
