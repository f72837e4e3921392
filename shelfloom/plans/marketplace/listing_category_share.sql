-- uses: typed_snapshots
WITH categories AS (
    SELECT CASE WHEN regexp_matches(title, '面膜|面贴膜|眼膜') THEN '面膜'
            WHEN contains(title, '霜') THEN '面霜' WHEN contains(title, '精华') THEN '精华'
            WHEN regexp_matches(title, '水|乳') THEN '爽肤水'
            WHEN regexp_matches(title, '洁面|洗面奶') THEN '洁面'
            WHEN contains(title, '防晒') THEN '防晒'
            WHEN regexp_matches(title, '口红|唇膏') THEN '口红'
            WHEN regexp_matches(title, '粉底|粉饼') THEN '粉底'
            WHEN regexp_matches(title, '套装|礼盒|组合') THEN '套装' ELSE '其他' END AS category,
        sum(sale_count)::BIGINT AS total_sales, sum(price * sale_count)::DOUBLE AS gmv,
        avg(price)::DOUBLE AS avg_price
    FROM typed_snapshots WHERE price >= 0 GROUP BY category
)
SELECT *, total_sales / nullif(sum(total_sales) OVER (), 0) AS sales_share,
    (row_number() OVER (ORDER BY total_sales DESC, category) <= 3)::INT AS is_top_3
FROM categories
