-- uses: typed_orders
SELECT o.* EXCLUDE (place), coalesce(a.province, place, '未知') AS province
FROM (SELECT *, regexp_extract(address, '^[^\t-\r\x85\pZ]+') AS place FROM typed_orders) AS o
LEFT JOIN province_aliases AS a ON short_name = place
