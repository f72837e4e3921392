-- uses: market_lines
SELECT category, sum(qty)::BIGINT AS qty, sum(amount)::DOUBLE AS amount,
    count(DISTINCT province) AS provinces, avg(list_price)::DOUBLE AS avg_list_price,
    sum(amount)::DOUBLE / max(sum(amount)) OVER () AS heat,
    provinces / (SELECT count(DISTINCT province) FROM market_lines) AS penetration
FROM market_lines WHERE category IS NOT NULL GROUP BY category
