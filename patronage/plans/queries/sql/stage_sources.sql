SELECT 'src_sale_item' AS table_name, 7 AS n_columns, count(*) AS n_rows FROM src_sale_item
UNION ALL SELECT 'src_sale', 4, count(*) FROM src_sale
UNION ALL SELECT 'src_return_item', 5, count(*) FROM src_return_item
UNION ALL SELECT 'src_customer', 7, count(*) FROM src_customer
UNION ALL SELECT 'src_product', 5, count(*) FROM src_product
UNION ALL SELECT 'src_central_product', 7, count(*) FROM src_central_product
UNION ALL SELECT 'src_store', 8, count(*) FROM src_store
UNION ALL SELECT 'src_city_zone', 5, count(*) FROM src_city_zone
UNION ALL SELECT 'src_category', 2, count(*) FROM src_category
UNION ALL SELECT 'src_brand', 2, count(*) FROM src_brand
UNION ALL SELECT 'src_return_reason', 2, count(*) FROM src_return_reason
UNION ALL SELECT 'src_offer', 5, count(*) FROM src_offer
