-- uses: dated_lines
SELECT province, city, count(DISTINCT customer_id) AS customers,
    coalesce(sum(amount), 0)::DOUBLE AS amount,
    CASE WHEN count(city_id) = 0 THEN 'unlisted' WHEN customers > 0 THEN '已覆盖' ELSE '空白'
    END AS status
FROM (FROM dated_lines UNION ALL BY NAME FROM city_directory)
WHERE province IS NOT NULL AND city IS NOT NULL GROUP BY province, city
