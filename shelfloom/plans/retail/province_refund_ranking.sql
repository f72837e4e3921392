-- uses: located_orders
WITH provinces AS (
    SELECT province, count(*) AS orders, sum(gross)::DOUBLE AS gross, sum(paid)::DOUBLE AS paid,
        sum(refund)::DOUBLE AS refund,
        sum(refund * 1000000)::HUGEINT / nullif(sum(paid * 1000000)::HUGEINT, 0) AS refund_rate
    FROM located_orders GROUP BY province HAVING orders >= 50
)
SELECT province,
    (row_number() OVER (ORDER BY refund_rate DESC NULLS LAST, province))::INT AS refund_rank,
    orders, gross, paid, refund, refund_rate, 1 - paid / nullif(gross, 0) AS unpaid_rate
FROM provinces QUALIFY refund_rank <= 15
