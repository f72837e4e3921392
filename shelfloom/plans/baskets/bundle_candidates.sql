-- uses: subcategory_cooccurrence, typed_lines, first_products
WITH flagships AS (
    SELECT subcategory, coalesce(product_name, '未知商品') AS product_name, list_price
    FROM first_products QUALIFY row_number() OVER (PARTITION BY subcategory ORDER BY row_no) = 1
), baskets AS (
    SELECT order_id FROM typed_lines GROUP BY order_id HAVING count(*) >= 2
), pairs AS (
    SELECT subcategory_a, subcategory_b, pair_count,
        pair_count / (SELECT count(order_id) FROM baskets) AS support,
        a.product_name || '+' || b.product_name || '组合' AS bundle_name,
        a.list_price + b.list_price AS price
    FROM subcategory_cooccurrence
    JOIN flagships AS a ON a.subcategory = subcategory_a
    JOIN flagships AS b ON b.subcategory = subcategory_b
    WHERE subcategory_a < subcategory_b AND pair_count > 0
), priced AS (
    SELECT *, CASE WHEN support >= 0.03 THEN 0.85 WHEN support >= 0.01 THEN 0.80 ELSE 0.75 END AS cut
    FROM pairs
)
SELECT * EXCLUDE (price, cut), price::DOUBLE AS original_price, cut::DOUBLE AS rate,
    if(abs(price * cut * 100) % 20 = 5, trunc(price * cut * 10) * 0.1, round(price * cut, 1))::DOUBLE
        AS bundle_price,
    CASE cut WHEN 0.85 THEN '强烈推荐' WHEN 0.80 THEN '推荐' ELSE '常规' END AS recommendation,
    (row_number() OVER (ORDER BY pair_count DESC, subcategory_a, subcategory_b))::INT AS pair_rank
FROM priced
