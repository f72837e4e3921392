-- uses: dated_lines
WITH clipped AS (
    SELECT row_no, order_id, order_date, coalesce(customer_id, '未知客户') AS customer_id,
        coalesce(sales_region, '未知区域') AS sales_region,
        coalesce(province, '未知省份') AS province, coalesce(city, '未知地市') AS city,
        coalesce(product_id, '未知商品') AS product_id,
        greatest(COLUMNS('qty|unit_price|amount'), 0)
    FROM dated_lines WHERE order_id IS NOT NULL
), reconciled AS (
    SELECT * REPLACE (
        CASE WHEN abs(amount - qty * unit_price) > if(amount = 0, 0.5, amount * 0.5)
            THEN qty * unit_price ELSE amount END AS amount)
    FROM clipped
)
SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM reconciled GROUP BY ALL
