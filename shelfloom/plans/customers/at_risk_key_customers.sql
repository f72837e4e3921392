-- uses: customer_rfm
SELECT customer_id, (row_number() OVER (ORDER BY monetary DESC, customer_id))::INT AS risk_rank,
    recency_days, frequency, monetary, rfm_score, 0.3 * monetary AS recoverable
FROM customer_rfm WHERE tier = '流失风险' QUALIFY risk_rank <= 10
