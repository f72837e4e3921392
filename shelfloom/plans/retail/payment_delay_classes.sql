-- uses: typed_orders
SELECT delay_class, count(row_no) AS orders,
    count(row_no) / nullif(sum(count(row_no)) OVER (), 0) AS order_share
FROM (SELECT unnest(['未付款', '当日付款', '延迟付款']) AS delay_class)
LEFT JOIN (
    SELECT row_no, CASE WHEN paid_at IS NULL THEN '未付款'
        WHEN paid_at < created_at + INTERVAL 24 HOUR THEN '当日付款' ELSE '延迟付款'
    END AS delay_class
    FROM typed_orders WHERE created_at IS NOT NULL
) USING (delay_class)
GROUP BY delay_class
