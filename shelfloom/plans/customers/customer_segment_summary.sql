-- uses: customer_value_scores
SELECT segment, count(*) AS customers, count(*) / sum(count(*)) OVER () AS customer_share,
    sum(monetary) AS monetary,
    sum(monetary) / nullif(sum(sum(monetary::DECIMAL(38, 6))) OVER (), 0) AS monetary_share,
    priority, budget::DOUBLE AS budget_share
FROM customer_value_scores JOIN (VALUES
    ('优质客户', 'P0', 0.40), ('潜力客户', 'P1', 0.30), ('普通客户', 'P2', 0.15),
    ('待激活客户', 'P3', 0.10), ('流失风险', 'P4', 0.05)
) AS plans (segment, priority, budget) USING (segment)
GROUP BY segment, priority, budget
