-- uses: typed_lines, first_products
SELECT product_id, product_name, subcategory, category, sum(qty)::BIGINT AS qty,
    sum(amount)::DOUBLE AS amount, count(DISTINCT order_id) AS orders,
    sum(amount)::DOUBLE / coalesce(nullif(sum(qty), 0), 1) AS avg_unit_price
FROM first_products JOIN typed_lines USING (product_id) GROUP BY 1, 2, 3, 4
