-- uses: cleaned_lines, cleaned_products, cleaned_listings, listing_features, counted_stock
WITH offers AS (
    FROM cleaned_listings JOIN listing_features USING (listing_id, shop)
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY sale_count DESC, row_no) = 1
    ORDER BY sale_count DESC, row_no LIMIT 30
), items AS (
    SELECT product_id, 'wholesale' AS channel, product_name, subcategory, category,
        sum(qty)::BIGINT AS total_qty, count(*) AS order_count, list_price AS price,
        max(order_date) AS last_sold
    FROM cleaned_lines JOIN cleaned_products USING (product_id)
    WHERE regexp_full_match(product_id, 'X[0-9]+') GROUP BY ALL
    UNION ALL
    SELECT 'TB-' || listing_id, 'online', title[:50], category, category, sale_count, 0, price, NULL
    FROM offers
)
SELECT items.*, coalesce(stock, 0) AS stock, last_restock, counted_stock.stock AS counted
FROM items LEFT JOIN counted_stock USING (product_id)
