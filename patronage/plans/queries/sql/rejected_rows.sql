SELECT *
FROM (
    SELECT 'src_customer', customer_id, CASE WHEN created_at IS NULL THEN 'created_at' END FROM src_customer
    UNION ALL
    SELECT 'src_store', store_id, CASE WHEN name IS NULL THEN 'name' END FROM src_store
    UNION ALL
    SELECT 'src_product', product_id, CASE WHEN name IS NULL THEN 'name' ELSE 'price' END
    FROM src_product ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'src_sale_item', sale_item_id, reason FROM screened_lines
    UNION ALL
    SELECT 'src_return_item', return_id,
           CASE WHEN coalesce(quantity, 0) <= 0 THEN 'quantity'
                WHEN coalesce(year(return_date), 0) NOT BETWEEN 2019 AND 2026 THEN 'date'
                ELSE 'line' END
    FROM src_return_item ANTI JOIN fact_returns USING (return_id)
) screened(table_name, row_id, reason)
WHERE reason IS NOT NULL
