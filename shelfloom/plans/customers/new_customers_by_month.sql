-- uses: dated_lines
SELECT first_month, count(*) AS new_customers
FROM (
    SELECT strftime(min(order_date), '%Y-%m') AS first_month
    FROM dated_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
GROUP BY first_month
