-- uses: typed_orders
WITH tally AS (
    SELECT scorer, threshold, count(*) FILTER (refund > 0) AS hits,
        count(*) FILTER (refund <= 0) AS misses
    FROM (
        SELECT refund, unnest(['gross', 'delay']) AS scorer,
            unnest([gross::DOUBLE, coalesce(delay_seconds, 0)]) AS threshold
        FROM typed_orders WHERE paid > 0)
    GROUP BY ALL
)
SELECT scorer, row_number() OVER falling AS point_no, threshold,
    (sum(hits) OVER falling)::BIGINT AS true_pos, (sum(misses) OVER falling)::BIGINT AS false_pos,
    true_pos / nullif(sum(hits) OVER (PARTITION BY scorer), 0) AS tpr,
    false_pos / nullif(sum(misses) OVER (PARTITION BY scorer), 0) AS fpr
FROM tally WINDOW falling AS (PARTITION BY scorer ORDER BY threshold DESC)
