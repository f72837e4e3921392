-- uses: dated_lines
SELECT qty, unnest(['product_mean', 'province_mean']) AS predictor,
    unnest([product_units, province_units]) AS group_units,
    unnest([product_lines, province_lines]) AS group_lines
FROM (
    SELECT qty, sum(qty) OVER (PARTITION BY product_id) AS product_units,
        count(*) OVER (PARTITION BY product_id) AS product_lines,
        sum(qty) OVER (PARTITION BY province) AS province_units,
        count(*) OVER (PARTITION BY province) AS province_lines
    FROM dated_lines WHERE qty > 0)
