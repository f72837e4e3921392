-- uses: dated_lines, first_products
SELECT dated_lines.*, subcategory, category, list_price
FROM dated_lines LEFT JOIN first_products USING (product_id)
