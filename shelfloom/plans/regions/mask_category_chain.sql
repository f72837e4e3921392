-- uses: typed_snapshots, first_products, catalogued_lines
SELECT *, if(mask_gmv > 0, channel_amount / nullif(mask_gmv, 0), 0) AS channel_ratio,
    (channel_ratio > 1)::INT AS is_overstocked
FROM (
    SELECT count(*) FILTER (is_mask) AS mask_snapshots, avg(is_mask::INT) AS snapshot_share,
        coalesce(sum(price * sale_count) FILTER (is_mask), 0)::DOUBLE AS mask_gmv
    FROM (SELECT *, regexp_matches(coalesce(title, ''), '面膜|面贴|眼膜') AS is_mask
        FROM typed_snapshots))
POSITIONAL JOIN (
    SELECT count(*) FILTER (subcategory = '面膜') AS mask_products,
        mask_products / nullif(count(*), 0) AS product_share
    FROM first_products)
POSITIONAL JOIN (
    SELECT coalesce(sum(amount), 0)::DOUBLE AS channel_amount
    FROM catalogued_lines WHERE subcategory = '面膜')
