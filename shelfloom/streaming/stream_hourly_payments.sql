-- uses: located_orders
SELECT province, date_trunc('hour', created_at) AS hour_start, count(*) AS orders,
    count(*) FILTER (paid > 0) AS paid_orders, count(*) FILTER (paid = 0) AS abandoned_orders,
    sum(paid)::DOUBLE AS paid, sum(refund)::DOUBLE AS refund,
    sum(refund)::DOUBLE / nullif(sum(paid), 0) AS refund_rate
FROM located_orders WHERE created_at IS NOT NULL GROUP BY 1, 2
