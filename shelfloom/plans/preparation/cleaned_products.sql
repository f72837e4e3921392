-- uses: first_products
SELECT product_id, coalesce(product_name, '未知商品') AS product_name,
    coalesce(subcategory, '未知小类') AS subcategory, coalesce(category, '未知大类') AS category,
    greatest(list_price, 0) AS list_price
FROM first_products
