-- uses: dated_lines
SELECT *, avg(customers) OVER () AS avg_customers, avg(amount) OVER () AS avg_amount,
    (customers < avg_customers)::INT AS is_thin
FROM (
    SELECT province, count(DISTINCT customer_id) AS customers, count(DISTINCT city) AS cities,
        sum(amount)::DOUBLE AS amount
    FROM dated_lines WHERE province IS NOT NULL GROUP BY province)
