-- uses: cleaned_orders
SELECT order_id, row_no, COLUMNS('^(?:gross|paid|refund)$')::DOUBLE, province, created_at, paid_at
FROM cleaned_orders
