SELECT report, n_rows, coalesce(summed, 0)::DECIMAL(20, 2) AS margin
FROM (
    SELECT 'global_kpis', count(*), sum(total_margin) FROM global_kpis
    UNION ALL SELECT 'monthly_sales', count(*), sum(margin) FROM monthly_sales
    UNION ALL SELECT 'customer_orders', count(*), sum(margin) FROM customer_orders
    UNION ALL SELECT 'store_metrics', count(*), sum(margin) FROM store_metrics
    UNION ALL SELECT 'customer_value', count(*), sum(margin_total) FROM segmented_customers
    UNION ALL SELECT 'segment_summary', count(*), sum(total_margin)::DECIMAL(20, 2) FROM segment_summary
) reports(report, n_rows, summed)
