-- uses: cleaned_products
SELECT * REPLACE (list_price::DOUBLE AS list_price) FROM cleaned_products
