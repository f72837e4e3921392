-- uses: discount_offers
SELECT row_no, product_id, round(100 * rate)::INT AS rate_pct, new_price, demand, stock_gap,
    revenue, revenue_change, profit, margin, is_chosen
FROM discount_offers
