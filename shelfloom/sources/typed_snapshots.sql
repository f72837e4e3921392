SELECT row_no, snapshot_date,
    nullif(regexp_replace(COLUMNS('listing_id|title|shop'),
        '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
    coalesce(TRY_CAST(regexp_extract(regexp_replace(price, '[元¥,\t-\r\x85\pZ]', '', 'g'),
        '^[+-]?\d{1,12}(\.\d+)?$') AS DECIMAL(24, 6)), 0) AS price,
    coalesce(sale_count, 0) AS sale_count,
    coalesce(comment_count, 0) AS comment_count
FROM listing_snapshots
