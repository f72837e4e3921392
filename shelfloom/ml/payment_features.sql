-- uses: located_orders
WITH timed AS (
    SELECT row_no, (paid_at IS NOT NULL)::INT AS is_paid, gross::DOUBLE AS gross,
        len(list_filter([50, 100, 200, 500, 1000], lambda edge: gross > edge))::INT AS gross_band,
        hour(created_at)::INT AS order_hour, (isodow(created_at) > 5)::INT AS is_weekend,
        CASE WHEN order_hour <= 5 THEN '凌晨' WHEN order_hour <= 11 THEN '上午'
            WHEN order_hour <= 13 THEN '午间' WHEN order_hour <= 17 THEN '下午'
            WHEN order_hour <= 21 THEN '晚间' ELSE '深夜' END AS day_part,
        province
    FROM located_orders WHERE created_at IS NOT NULL
)
SELECT * EXCLUDE (province),
    avg(is_paid) OVER (PARTITION BY gross_band, day_part) AS band_part_pay_rate, province,
    (dense_rank() OVER (ORDER BY province) - 1)::INT AS province_code,
    avg(is_paid) OVER (PARTITION BY province) AS province_pay_rate
FROM timed
