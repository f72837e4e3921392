-- uses: typed_price_uploads, bundle_candidates
SELECT row_no, product_id, subcategory, pair_rank, bundle_name,
    if(subcategory = subcategory_a, subcategory_b, subcategory_a) AS partner, bundle_price,
    coalesce(0.3 * (original_price - bundle_price), 0) AS profit_boost
FROM typed_price_uploads LEFT JOIN (FROM bundle_candidates WHERE pair_rank <= 20)
    ON subcategory IN (subcategory_a, subcategory_b)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY pair_rank) = 1
