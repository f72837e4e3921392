-- uses: stocked_items, inventory_adjustment_plan
SELECT (row_number() OVER (ORDER BY forecast_qty DESC, product_id))::INT AS demand_rank, product_id,
    product_name, hotness, stock, forecast_qty, restock_qty,
    ['马上下单，把存量提高一半', '提前下单，把存量提高两成', '降价甩卖，尽快腾出库位',
        '逐步压低存量', '先卖完现货，期间不再采购', '把下一次采购往后推',
        '不采购，继续看销量', '停购，并评估是否退出', '卖得好且货够用，无需调整',
        '照常采购'][action_priority] AS action
FROM stocked_items JOIN inventory_adjustment_plan USING (product_id) QUALIFY demand_rank <= 20
