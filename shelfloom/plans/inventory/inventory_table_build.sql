-- uses: stocked_items
SELECT * EXCLUDE (price, last_sold, counted) FROM stocked_items
