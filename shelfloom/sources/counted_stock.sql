WITH bare AS (
    SELECT regexp_replace(product_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS product_id,
        coalesce(stock, 0) AS stock, last_restock
    FROM stock_counts
)
SELECT * FROM bare WHERE product_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY last_restock DESC NULLS LAST, stock DESC) = 1
