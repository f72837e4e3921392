-- uses: brand_scorecard
SELECT shop, (row_number() OVER (ORDER BY gmv DESC, shop))::INT AS gmv_rank, gmv,
    coalesce(100 * COLUMNS('_score$') / nullif(greatest(max(COLUMNS('_score$')) OVER (), 0), 0), 0)
FROM (
    SELECT shop, gmv, avg_price AS price_score, gmv AS gmv_score, snapshots AS range_score,
        hit_rate AS hit_score, comment_rate AS comment_score, price_bands AS band_score
    FROM brand_scorecard)
QUALIFY gmv_rank <= 15
