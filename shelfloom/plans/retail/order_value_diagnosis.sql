-- uses: typed_orders
WITH bands AS (
    SELECT CASE WHEN paid >= 500 THEN '500元以上' WHEN paid >= 200 THEN '200-500元'
            WHEN paid >= 100 THEN '100-200元' WHEN paid >= 50 THEN '50-100元' ELSE '0-50元'
        END AS band, count(*) AS orders, sum(paid) AS money
    FROM typed_orders WHERE created_at IS NOT NULL AND paid > 0 GROUP BY band
)
SELECT band, orders, money::DOUBLE AS paid, paid / orders AS avg_paid,
    orders / sum(orders) OVER () AS order_share, paid / sum(money) OVER () AS paid_share,
    (sum(money) OVER ())::DOUBLE / sum(orders) OVER () AS overall_avg_paid,
    CASE WHEN sum(if(band = '0-50元', orders, -orders)) OVER () > 0 THEN 'small_baskets'
        WHEN sum(money - 100 * orders) OVER () < 0 THEN 'low_value' ELSE 'healthy' END AS diagnosis
FROM bands
