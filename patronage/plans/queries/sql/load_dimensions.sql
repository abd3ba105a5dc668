SELECT 'dim_date' AS table_name, DATE '2027-01-01' - DATE '2019-01-01' AS n_rows, 0::BIGINT AS n_rejected
UNION ALL SELECT 'dim_customer', count(*), (SELECT count(*) FROM src_customer) - count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), (SELECT count(*) FROM src_product) - count(*) FROM dim_product
UNION ALL SELECT 'dim_location', count(*), (SELECT count(*) FROM src_store) - count(*) FROM dim_location
