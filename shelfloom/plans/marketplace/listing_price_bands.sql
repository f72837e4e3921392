-- uses: typed_snapshots
WITH banded AS (
    SELECT price, sale_count, unnest(['range', 'tier']) AS scheme, 1 + unnest([
        len(list_filter([50, 100, 200, 500, 1000], lambda edge: price > edge)),
        len(list_filter([50, 100, 200, 500], lambda edge: price >= edge))])::INT AS band_no
    FROM typed_snapshots WHERE price >= 0
)
SELECT scheme, if(scheme = 'range',
        ['0-50元', '50-100元', '100-200元', '200-500元', '500-1000元', '1000元以上'],
        ['50元以下引流款', '50-100元大众款', '100-200元品质款', '200-500元中高端', '500元以上高端款']
    )[band_no] AS band,
    band_no, count(*) AS snapshots, sum(sale_count)::BIGINT AS total_sales,
    avg(sale_count) AS avg_sales, sum(price * sale_count)::DOUBLE AS gmv,
    avg(price)::DOUBLE AS avg_price,
    (row_number() OVER (PARTITION BY scheme ORDER BY gmv DESC, band_no) = 1)::INT AS is_best
FROM banded GROUP BY scheme, band_no
