-- uses: baseline_residuals
-- A residual is the fraction r / n, the least a / b and the greatest c / d, so bins are exact.
WITH fractions AS (
    SELECT predictor, qty * group_lines - group_units AS r, group_lines AS n FROM baseline_residuals
), ranges AS (
    SELECT predictor, unnest(arg_min({'a': r, 'b': n}, r / n)), unnest(arg_max({'c': r, 'd': n}, r / n))
    FROM fractions GROUP BY predictor
), binned AS (
    SELECT predictor,
        least(30, coalesce(30 * (r * b - a * n) * d // nullif((c * b - a * d) * n, 0), 15) + 1)
            AS bin_no
    FROM fractions JOIN ranges USING (predictor)
), bins AS (
    SELECT predictor, if(a * d = c * b, 0.5, 0) AS margin, a / b - margin AS low,
        c / d + margin AS high, unnest(range(1, 31)) AS bin_no
    FROM ranges
)
SELECT predictor, bin_no::INT AS bin_no, low + (high - low) * (bin_no - 1) / 30 AS lower_edge,
    low + (high - low) * bin_no / 30 AS upper_edge, count(binned.bin_no) AS line_count
FROM bins LEFT JOIN binned USING (predictor, bin_no) GROUP BY ALL
