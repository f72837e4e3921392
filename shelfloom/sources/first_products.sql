WITH bare AS (
    SELECT row_no,
        nullif(regexp_replace(COLUMNS('product_id|product_name|category'),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
        coalesce(TRY_CAST(regexp_extract(regexp_replace(list_price, '[元¥,\t-\r\x85\pZ]', '', 'g'),
            '^[+-]?\d{1,12}(\.\d+)?$') AS DECIMAL(24, 6)), 0) AS list_price
    FROM product_catalog
)
SELECT * FROM bare WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no) = 1
