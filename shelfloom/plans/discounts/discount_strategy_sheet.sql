-- uses: discount_plan, discount_bundle_match
SELECT row_no, plan.product_id, product_name, hotness, round(100 * rate)::INT || '%' AS rate_text,
    new_price, demand, revenue, profit, if(revenue > 0, profit / revenue, 0) AS margin,
    ceil(stock_gap)::BIGINT AS units_short, bundle_name, bundle_price, profit_boost,
    concat_ws('; ',
        CASE WHEN rate >= 0.9 THEN '原价或小幅折扣' WHEN rate >= 0.8 THEN '中等折扣，提升销量'
            ELSE '较大折扣，快速清库存' END,
        '推荐搭配套餐: ' || bundle_name, '需补货 ' || nullif(units_short, 0) || ' 件') AS strategy
FROM discount_plan AS plan
JOIN discount_bundle_match USING (row_no) JOIN typed_price_uploads USING (row_no)
