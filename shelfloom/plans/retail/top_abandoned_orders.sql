-- uses: located_orders
SELECT row_no, (row_number() OVER (ORDER BY gross DESC, row_no))::INT AS gross_rank, order_id,
    gross::DOUBLE AS gross, province, created_at
FROM located_orders WHERE created_at IS NOT NULL AND gross > 100 AND paid = 0
QUALIFY gross_rank <= 20
