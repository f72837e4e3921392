-- uses: typed_snapshots
SELECT listing_id, coalesce(shop, '未知品牌') AS shop, row_no, snapshot_date,
    coalesce(title, '未知商品') AS title, greatest(least(price, 10000), 0) AS price,
    greatest(sale_count, 0) AS sale_count,
    greatest(least(comment_count, sale_count), 0) AS comment_count
FROM typed_snapshots WHERE listing_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id, coalesce(shop, '未知品牌') ORDER BY row_no) = 1
