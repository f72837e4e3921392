-- uses: typed_orders
SELECT breakdown, bucket, count(*) AS orders, sum(gross)::DOUBLE AS lost_gross,
    0.3 * lost_gross AS recoverable,
    count(*) / (SELECT count(created_at) FROM typed_orders) AS order_share
FROM (
    SELECT gross, unnest(['hour', 'band', 'total']) AS breakdown, unnest([
        strftime(created_at, '%H'),
        CASE WHEN gross >= 500 THEN '500元以上' WHEN gross >= 200 THEN '200-500元'
            WHEN gross >= 100 THEN '100-200元' WHEN gross >= 50 THEN '50-100元' ELSE '0-50元' END,
        'all']) AS bucket
    FROM typed_orders WHERE created_at IS NOT NULL AND paid = 0)
GROUP BY breakdown, bucket
