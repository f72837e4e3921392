-- uses: typed_orders
SELECT created_at::DATE AS order_day, count(*) AS orders, sum(paid)::DOUBLE AS paid,
    sum(refund)::DOUBLE AS refund, sum(refund)::DOUBLE / nullif(sum(paid), 0) AS refund_rate
FROM typed_orders WHERE created_at IS NOT NULL GROUP BY order_day
