-- uses: typed_lines, first_products
WITH counted AS (
    SELECT order_id, subcategory, count(*) AS n
    FROM typed_lines JOIN first_products USING (product_id) GROUP BY ALL
), names AS (
    SELECT DISTINCT subcategory FROM first_products WHERE subcategory IS NOT NULL
), cells AS (
    SELECT subcategory_a, subcategory_b, coalesce(sum(pairs), 0)::BIGINT AS pair_count
    FROM (
        SELECT subcategory AS subcategory_a,
            unnest((SELECT list(subcategory) FROM names)) AS subcategory_b
        FROM names)
    LEFT JOIN (
        SELECT a.subcategory AS subcategory_a, b.subcategory AS subcategory_b,
            a.n * (b.n - (a.subcategory = b.subcategory)::INT) AS pairs
        FROM counted AS a JOIN counted AS b USING (order_id)
    ) USING (subcategory_a, subcategory_b)
    GROUP BY ALL
), busiest AS (
    SELECT subcategory_a FROM cells GROUP BY 1 ORDER BY sum(pair_count) DESC, 1 LIMIT 12
)
SELECT *, pair_count / (1 + sum(pair_count) OVER (PARTITION BY subcategory_a)) AS affinity,
    (subcategory_a IN (FROM busiest) AND subcategory_b IN (FROM busiest))::INT AS in_top_12
FROM cells
