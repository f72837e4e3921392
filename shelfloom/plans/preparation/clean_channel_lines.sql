-- uses: cleaned_lines
SELECT * REPLACE (unit_price::DOUBLE AS unit_price, amount::DOUBLE AS amount) FROM cleaned_lines
