-- uses: market_lines, province_market_stats, category_market_stats
SELECT province, category, p.amount AS province_amount, c.amount AS category_amount
FROM (
    SELECT province, amount, unnest((SELECT list(category) FROM category_market_stats)) AS category
    FROM province_market_stats) AS p
JOIN category_market_stats AS c USING (category)
ANTI JOIN market_lines USING (province, category)
