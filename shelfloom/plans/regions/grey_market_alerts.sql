-- uses: catalogued_lines, located_orders
WITH retail AS (
    SELECT province, count(*) AS n, sum(paid) AS paid_sum, sum(refund) AS refund_sum,
        sum(count(*)) OVER () AS all_n, sum(sum(gross)) OVER () AS all_gross,
        sum(sum(paid)) OVER () AS all_paid, sum(sum(refund)) OVER () AS all_refund
    FROM located_orders WHERE created_at IS NOT NULL GROUP BY province
), markets AS (
    SELECT province, category, sum(amount) AS amount
    FROM catalogued_lines WHERE province IS NOT NULL GROUP BY ALL
)
SELECT province, paid_sum::DOUBLE / n AS avg_paid, all_gross::DOUBLE / all_n AS overall_avg_gross,
    avg_paid / nullif(overall_avg_gross, 0) - 1 AS price_gap,
    (refund_sum * 1000000)::HUGEINT / nullif(paid_sum * 1000000, 0)::HUGEINT AS refund_rate,
    (all_refund * 1000000)::HUGEINT / nullif(all_paid * 1000000, 0)::HUGEINT AS overall_refund_rate,
    channel_amount,
    CASE WHEN channel_amount > (
        SELECT quantile_cont(amount::DOUBLE, 0.75) FROM markets WHERE category IS NOT NULL
    ) THEN 'HIGH' ELSE 'MEDIUM' END AS alert_level
FROM retail JOIN (
    SELECT province, sum(amount)::DOUBLE AS channel_amount FROM markets GROUP BY province
) USING (province)
WHERE 5 * paid_sum * all_n::BIGINT < 4 * all_gross * n AND refund_rate > overall_refund_rate
