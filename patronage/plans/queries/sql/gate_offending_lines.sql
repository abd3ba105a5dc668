SELECT rule, sale_item_id, sale_id, net_amount,
       (SELECT count(*) FROM src_return_item r WHERE r.sale_item_id = l.sale_item_id) AS n_source_returns
FROM (
    SELECT 'negative_net' AS rule, * FROM sale_lines WHERE net_amount < 0
    UNION ALL
    SELECT 'return_flag', * FROM sale_lines ANTI JOIN fact_returns USING (sale_item_id) WHERE is_returned
) l
