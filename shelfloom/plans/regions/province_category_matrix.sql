-- uses: catalogued_lines
WITH lines AS (
    FROM catalogued_lines WHERE province IS NOT NULL AND category IS NOT NULL
), leaders AS (
    SELECT list(category ORDER BY amount DESC, category)[:6] AS names
    FROM (SELECT category, sum(amount) AS amount FROM lines GROUP BY category)
)
SELECT province, (row_number() OVER (ORDER BY sum(amount) DESC, province))::INT AS province_rank,
    array_to_string(names, ',') AS categories,
    sum(amount * (category = names[1])::INT)::DOUBLE AS amount_1,
    sum(amount * (category = names[2])::INT)::DOUBLE AS amount_2,
    sum(amount * (category = names[3])::INT)::DOUBLE AS amount_3,
    sum(amount * (category = names[4])::INT)::DOUBLE AS amount_4,
    sum(amount * (category = names[5])::INT)::DOUBLE AS amount_5,
    sum(amount * (category = names[6])::INT)::DOUBLE AS amount_6
FROM (SELECT *, (FROM leaders) AS names FROM lines)
GROUP BY province, names QUALIFY province_rank <= 8
