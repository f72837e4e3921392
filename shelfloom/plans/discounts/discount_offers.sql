-- uses: typed_price_uploads
-- Quantities are counted in 365ths of a unit until they are returned, which keeps them exact.
WITH offers AS (
    SELECT *, coalesce(total_qty, 1000) AS sold, if(sold > 0, 30 * sold, 300 * 365) AS base,
        365 * 0.8 * stock AS available, unnest([0.70, 0.75, 0.80, 0.85, 0.90, 0.95]) AS rate
    FROM typed_price_uploads
), outcomes AS (
    SELECT *, base * (1 + if(rate < 0.8, 1.5, 1.2) * (1 - rate)) AS wanted,
        greatest(0, wanted - available) AS gap,
        least(wanted, available)::DOUBLE * price * rate AS takings,
        takings * (1 - 0.6 * rate) AS gain, least(base, available)::DOUBLE * price AS usual
    FROM offers
)
SELECT row_no, product_id, subcategory, price, stock, sold, wanted, rate::DOUBLE AS rate,
    (price * rate)::DOUBLE AS new_price, wanted::DOUBLE / 365 AS demand,
    gap::DOUBLE / 365 AS stock_gap, takings / 365 AS revenue, gain / 365 AS profit,
    CASE WHEN usual > 0 THEN takings / usual - 1 ELSE 0 END AS revenue_change,
    CASE WHEN takings > 0 THEN profit / revenue ELSE 0 END AS margin,
    (row_number() OVER (PARTITION BY row_no ORDER BY gap, gain DESC, rate) = 1)::INT AS is_chosen
FROM outcomes
