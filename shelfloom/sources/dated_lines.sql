-- uses: typed_lines
SELECT * FROM typed_lines WHERE year(order_date) < 2030
