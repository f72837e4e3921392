WITH lines AS (
    SELECT upload_id, unnest(filled) AS line, generate_subscripts(filled, 1) - 1 AS record_no
    FROM (
        SELECT upload_id, list_filter(
            regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
            lambda line: regexp_matches(line, '[^\t-\r\x85\pZ]')) AS filled
        FROM order_uploads)
)
SELECT upload_id, record_no,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(regexp_replace(
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END,
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''))
    END AS fields
FROM lines
