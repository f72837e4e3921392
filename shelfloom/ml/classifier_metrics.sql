-- uses: payment_features
WITH scored AS (
    SELECT is_paid = 1 AS positive, (SELECT avg(is_paid) FROM payment_features) AS usual,
        unnest(['band_part', 'province']) AS scorer,
        unnest([band_part_pay_rate, province_pay_rate]) AS score
    FROM payment_features
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM scored WINDOW rising AS (PARTITION BY scorer ORDER BY score)
)
SELECT scorer, count(*) FILTER (positive AND score >= usual) AS true_pos,
    count(*) FILTER (NOT positive AND score >= usual) AS false_pos,
    count(*) FILTER (positive AND score < usual) AS false_neg,
    count(*) FILTER (NOT positive AND score < usual) AS true_neg,
    coalesce((true_pos + true_neg) / nullif(count(score), 0), 0) AS accuracy,
    coalesce(true_pos / nullif(true_pos + false_pos, 0), 0) AS precision_score,
    coalesce(true_pos / nullif(true_pos + false_neg, 0), 0) AS recall_score,
    coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1,
    (avg(mean_rank) FILTER (positive) - (true_pos + false_neg + 1) / 2)
        / nullif(false_pos + true_neg, 0) AS auc
FROM (SELECT unnest(['band_part', 'province']) AS scorer) LEFT JOIN ranked USING (scorer)
GROUP BY scorer
