-- The lines that load.
SELECT * EXCLUDE (reason),
       sale_timestamp::DATE AS sale_day,
       (quantity * unit_cost::DECIMAL(20, 2))::DECIMAL(20, 2) AS cost_amount,
       (net_amount - cost_amount)::DECIMAL(20, 2) AS margin_amount,
       coalesce(sale_item_id IN (SELECT sale_item_id FROM src_return_item), false) AS is_returned
FROM screened_lines
WHERE reason IS NULL
