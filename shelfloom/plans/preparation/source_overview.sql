-- uses: typed_orders, typed_snapshots, dated_lines, first_products
SELECT * FROM
    (SELECT count(*) AS retail_rows, coalesce(sum(gross), 0)::DOUBLE AS retail_gross,
        coalesce(sum(paid), 0)::DOUBLE AS retail_paid,
        coalesce(sum(refund), 0)::DOUBLE AS retail_refund,
        if(retail_paid > 0, retail_refund / nullif(retail_paid, 0), 0) AS refund_rate,
        avg((paid = 0)::INT) AS unpaid_share FROM typed_orders)
    POSITIONAL JOIN (SELECT count(*) AS listing_rows,
        count(DISTINCT coalesce(shop, 'Unknown')) AS shops,
        coalesce(sum(sale_count), 0)::BIGINT AS listing_sales,
        coalesce(sum(price * sale_count), 0)::DOUBLE AS gmv, min(price)::DOUBLE AS min_price,
        max(price)::DOUBLE AS max_price, avg(price)::DOUBLE AS avg_price,
        coalesce(sum(comment_count), 0) / greatest(listing_sales, 1) AS comment_rate
        FROM typed_snapshots)
    POSITIONAL JOIN (SELECT count(*) AS channel_rows,
        coalesce(sum(amount), 0)::DOUBLE AS channel_amount, count(DISTINCT order_id) AS orders,
        count(DISTINCT customer_id) AS customers, count(DISTINCT province) AS provinces,
        count(DISTINCT city) AS cities, count(DISTINCT strftime(order_date, '%Y-%m')) AS months
        FROM dated_lines)
    POSITIONAL JOIN (SELECT count(*) AS products FROM first_products)
