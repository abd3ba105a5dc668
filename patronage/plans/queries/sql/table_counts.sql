SELECT table_name, n_rows FROM load_dimensions
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'fact_returns', count(*) FROM fact_returns
