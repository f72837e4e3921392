-- uses: dated_lines
SELECT province, sum(amount)::DOUBLE AS amount, sum(qty)::BIGINT AS qty,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
    sum(amount)::DOUBLE / nullif(customers, 0) AS amount_per_customer, lon, lat,
    (lat BETWEEN 18 AND 54 AND lon BETWEEN 73 AND 135)::INT AS on_map,
    (row_number() OVER (ORDER BY sum(amount) DESC, province))::INT AS amount_rank,
    (amount_rank <= 15)::INT AS is_top_15
FROM dated_lines JOIN province_points USING (province) GROUP BY province, lon, lat
