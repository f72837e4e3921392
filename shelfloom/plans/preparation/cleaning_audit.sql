-- uses: cleaned_orders, cleaned_listings, cleaned_lines, first_products
WITH screened AS (
    SELECT 'retail_orders' AS sheet, order_id AS id, true AS is_dated,
        row_no IN (SELECT row_no FROM cleaned_orders) AS is_kept
    FROM typed_orders
    UNION ALL
    SELECT 'listing_snapshots', listing_id, true, row_no IN (SELECT row_no FROM cleaned_listings)
    FROM typed_snapshots
    UNION ALL
    SELECT 'channel_lines', order_id, row_no IN (SELECT row_no FROM dated_lines),
        row_no IN (SELECT row_no FROM cleaned_lines)
    FROM typed_lines
    UNION ALL
    SELECT 'product_catalog', nullif(regexp_extract(product_id, '[^\t-\r\x85\pZ]'), ''), true,
        row_no IN (SELECT row_no FROM first_products)
    FROM product_catalog
)
SELECT sheet, count(is_kept) AS rows_read, count(is_kept) FILTER (id IS NULL) AS without_key,
    count(id) FILTER (NOT is_dated) AS bad_dates,
    count(id) FILTER (is_dated AND NOT is_kept) AS repeats, count(*) FILTER (is_kept) AS rows_kept,
    avg(is_kept::INT) AS kept_share
FROM (
    SELECT unnest(['retail_orders', 'listing_snapshots', 'channel_lines', 'product_catalog']) AS sheet)
LEFT JOIN screened USING (sheet) GROUP BY sheet
