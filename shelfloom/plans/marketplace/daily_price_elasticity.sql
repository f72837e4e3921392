-- uses: typed_snapshots
WITH daily AS (
    SELECT snapshot_date, sum(price * 1000000)::HUGEINT / (count(*) * 1000000) AS avg_price,
        sum(sale_count)::BIGINT AS total_sales, sum(price * sale_count)::DOUBLE AS gmv
    FROM typed_snapshots WHERE snapshot_date IS NOT NULL AND price >= 0 GROUP BY snapshot_date
), changes AS (
    SELECT *, avg_price / nullif(lag(avg_price) OVER in_time, 0) - 1 AS price_growth,
        total_sales / nullif(lag(total_sales) OVER in_time, 0) - 1 AS sales_growth,
        coalesce(abs(sales_growth / nullif(price_growth, 0)), 0) AS elasticity
    FROM daily WINDOW in_time AS (ORDER BY snapshot_date)
)
SELECT *, avg(elasticity) OVER () AS mean_elasticity, (mean_elasticity > 1)::INT AS is_elastic
FROM changes
