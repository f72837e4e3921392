-- uses: located_orders
SELECT order_id, row_no, greatest(gross, 0) AS gross, greatest(paid, 0) AS paid,
    greatest(least(refund, paid), 0) AS refund, province, created_at, paid_at, delay_seconds
FROM located_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no) = 1
