-- uses: located_orders
SELECT row_no, province, (refund > 0)::INT AS is_refunded, gross::DOUBLE AS gross,
    paid::DOUBLE AS paid, coalesce(hour(created_at), 0)::INT AS order_hour,
    coalesce(isodow(created_at) > 5, false)::INT AS is_weekend,
    coalesce(delay_seconds / 3600, 0) AS delay_hours,
    len(list_filter([50, 100, 200, 500, 1000], lambda edge: gross > edge))::INT AS gross_band,
    (dense_rank() OVER (ORDER BY province) - 1)::INT AS province_code,
    avg((refund > 0)::INT) OVER (PARTITION BY province) AS province_refund_rate
FROM located_orders WHERE paid > 0
