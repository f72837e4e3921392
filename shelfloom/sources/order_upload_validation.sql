-- uses: upload_lines
WITH headers AS (
    SELECT upload_id, len(fields) AS width, nullif(array_to_string(list_filter(
        ['订单编号', '总金额', '实付金额', '创建时间', '付款时间', '收货地址'],
        lambda heading: NOT list_contains(coalesce(fields, []), heading)), ','), '') AS missing
    FROM order_uploads LEFT JOIN (FROM upload_lines WHERE record_no = 0) USING (upload_id)
)
SELECT upload_id, missing AS missing_columns, (missing IS NULL)::INT AS is_accepted,
    count(record_no) AS data_lines,
    CASE WHEN missing IS NULL
        THEN count(record_no) FILTER (fields IS NULL OR len(fields) > width) END AS bad_lines
FROM headers LEFT JOIN (FROM upload_lines WHERE record_no > 0) USING (upload_id)
GROUP BY upload_id, missing
