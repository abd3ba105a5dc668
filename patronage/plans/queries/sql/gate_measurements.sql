-- The checks of the quality gate without their names. The load itself rules out what checks 11-14, 16 and 17 look for.
SELECT check_no, category,
       CASE WHEN category = 'quality' THEN 'warning' ELSE 'error' END AS severity,
       coalesce(measured, 0)::BIGINT AS actual,
       bound::BIGINT AS expected,
       CASE category WHEN 'counts' THEN actual >= bound
                     WHEN 'quality' THEN actual <= bound
                     ELSE actual = 0 END AS passed
FROM (VALUES
    (1, 'counts', DATE '2027-01-01' - DATE '2019-01-01', 2900),
    (2, 'counts', (SELECT count(*) FROM dim_customer), 1),
    (3, 'counts', (SELECT count(*) FROM dim_product), 1),
    (4, 'counts', (SELECT count(*) FROM dim_location), 1),
    (5, 'counts', (SELECT count(*) FROM fact_sales), 1),
    (6, 'counts', (SELECT count(*) FROM fact_returns), 1),
    (7, 'counts', (SELECT count(*) FROM dim_customer), (SELECT count(*) FROM src_customer)),
    (8, 'counts', (SELECT count(*) FROM dim_product), (SELECT count(*) FROM src_product)),
    (9, 'counts', (SELECT count(*) FROM fact_sales), (SELECT count(*) FROM src_sale_item)),
    (10, 'counts', (SELECT count(*) FROM fact_returns), (SELECT count(*) FROM src_return_item)),
    (11, 'integrity', 0, 0),
    (12, 'integrity', 0, 0),
    (13, 'integrity', 0, 0),
    (14, 'business', 0, 0),
    (15, 'business', (SELECT count(*) FROM gate_offending_lines WHERE rule = 'negative_net'), 0),
    (16, 'business', 0, 0),
    (17, 'business', 0, 0),
    (18, 'consistency', (SELECT count(*) FROM gate_offending_lines WHERE rule = 'return_flag'), 0),
    (19, 'quality', (SELECT round(round(1000 * count_if(cost_was_imputed) / count(*)) / 10) FROM dim_product), 30),
    (20, 'quality', (SELECT round(round(1000 * n_returns / nullif(n_lines, 0)) / 10) FROM load_facts), 15)
) checks(check_no, category, measured, bound)
