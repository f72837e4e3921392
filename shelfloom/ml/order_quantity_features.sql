-- uses: catalogued_lines
SELECT row_no, qty, year(order_date)::INT AS year_no, month(order_date)::INT AS month_no,
    quarter(order_date)::INT AS quarter_no, day(order_date)::INT AS day_of_month,
    (isodow(order_date) > 5)::INT AS is_weekend,
    (dense_rank() OVER (ORDER BY coalesce(category, '未知')) - 1)::INT AS category_code,
    (dense_rank() OVER (ORDER BY coalesce(subcategory, '未知')) - 1)::INT AS subcategory_code,
    (dense_rank() OVER (ORDER BY coalesce(sales_region, '未知')) - 1)::INT AS region_code,
    (dense_rank() OVER (ORDER BY coalesce(province, '未知')) - 1)::INT AS province_code,
    unit_price::DOUBLE AS unit_price, coalesce(unit_price - list_price, 0)::DOUBLE AS price_gap,
    coalesce(amount::DOUBLE / nullif(qty * list_price + 1, 0), 0) AS discount_rate
FROM catalogued_lines WHERE qty > 0
