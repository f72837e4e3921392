-- uses: cleaned_listings
SELECT * REPLACE (price::DOUBLE AS price) FROM cleaned_listings
