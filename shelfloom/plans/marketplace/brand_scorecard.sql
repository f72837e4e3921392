-- uses: typed_snapshots
SELECT coalesce(shop, 'Unknown') AS shop, count(*) AS snapshots, avg(price)::DOUBLE AS avg_price,
    sum(sale_count)::BIGINT AS total_sales, sum(price * sale_count)::DOUBLE AS gmv,
    sum(comment_count) / greatest(total_sales, 1) AS comment_rate,
    avg((sale_count > 10000)::INT) AS hit_rate,
    count(DISTINCT (price > 50, price > 100, price > 200, price > 500, price > 1000))::INT
        AS price_bands,
    100 * avg_price / (SELECT greatest(avg(price), 1) FROM typed_snapshots) AS premium_index,
    100 * avg(sale_count) / (SELECT greatest(avg(sale_count), 1) FROM typed_snapshots)
        AS efficiency_index
FROM typed_snapshots GROUP BY 1
