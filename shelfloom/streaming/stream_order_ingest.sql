-- uses: clean_retail_orders, typed_orders
SELECT * FROM clean_retail_orders
JOIN (SELECT order_id, count(*) AS times_seen FROM typed_orders GROUP BY order_id) USING (order_id)
