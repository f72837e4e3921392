-- uses: customer_value_scores
SELECT customer_id, segment, score, recency_days, frequency, monetary, 0.3 * monetary AS recoverable
FROM customer_value_scores
QUALIFY monetary > median(monetary) OVER () AND segment IN ('流失风险', '待激活客户')
