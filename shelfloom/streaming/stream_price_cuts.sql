-- uses: typed_snapshots
WITH daily AS (
    SELECT listing_id, snapshot_date, arg_min(price, row_no)::DOUBLE AS price
    FROM typed_snapshots WHERE listing_id IS NOT NULL AND snapshot_date IS NOT NULL AND price > 0
    GROUP BY listing_id, snapshot_date
)
SELECT listing_id, snapshot_date, lag(snapshot_date) OVER history AS prev_date, price,
    lag(price) OVER history AS prev_price, 1 - price / prev_price AS cut_depth
FROM daily WINDOW history AS (PARTITION BY listing_id ORDER BY snapshot_date)
QUALIFY price < prev_price
