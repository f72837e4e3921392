-- uses: dated_lines
SELECT ['1次', '2-3次', '4-5次', '6-10次', '10次以上'][band_no] AS band, band_no,
    count(*) AS customers
FROM (
    SELECT CASE WHEN count(*) > 10 THEN 5 WHEN count(*) > 5 THEN 4 WHEN count(*) > 3 THEN 3
        WHEN count(*) > 1 THEN 2 ELSE 1 END AS band_no
    FROM dated_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
GROUP BY band_no
