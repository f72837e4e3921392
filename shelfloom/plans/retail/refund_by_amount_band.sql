-- uses: typed_orders
SELECT band, band_no, count(row_no) AS orders, coalesce(sum(paid), 0)::DOUBLE AS paid,
    coalesce(sum(refund), 0)::DOUBLE AS refund,
    CASE WHEN sum(paid) > 0 THEN sum(refund)::DOUBLE / sum(paid) ELSE 0 END AS refund_rate
FROM (VALUES
    ('0-50', 1, 0, 50), ('50-100', 2, 50, 100), ('100-200', 3, 100, 200), ('200-500', 4, 200, 500),
    ('500-1000', 5, 500, 1000), ('1000+', 6, 1000, 999999)
) AS bands (band, band_no, low, high)
LEFT JOIN (FROM typed_orders WHERE created_at IS NOT NULL) ON gross > low AND gross <= high
GROUP BY band, band_no
