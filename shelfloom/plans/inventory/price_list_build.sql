-- uses: stocked_items
SELECT product_id, product_name, subcategory, category,
    if(price * 1000 % 20 = 5, price - 0.005, round(price, 2))::DOUBLE AS price,
    coalesce(counted, if(channel = 'online', greatest(3, total_qty // 60), total_qty // 30))
        AS stock,
    total_qty,
    (channel = 'online'
        AND regexp_matches(product_name, '套装|礼盒|组合|套组|搭配|礼包|[Ss][Ee][Tt]'))::INT
        AS is_bundle,
    row_number() OVER (ORDER BY TRY_CAST(product_id[2:] AS BIGNUM) NULLS LAST, product_id)
        AS list_position
FROM stocked_items
