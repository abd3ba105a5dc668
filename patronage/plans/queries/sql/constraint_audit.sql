SELECT *, violations = 0 AS passed
FROM (VALUES
    ('not_null', 'src_customer', 'created_at',
     (SELECT count(*) - count(created_at) FROM src_customer)),
    ('not_null', 'src_product', 'name',
     (SELECT count(*) - count(name) FROM src_product)),
    ('not_null', 'src_store', 'name',
     (SELECT count(*) - count(name) FROM src_store)),
    ('not_null', 'src_sale', 'sale_date',
     (SELECT count(*) - count(sale_date) FROM src_sale)),
    ('not_null', 'src_sale_item', 'quantity',
     (SELECT count(*) - count(quantity) FROM src_sale_item)),
    ('not_null', 'src_sale_item', 'unit_price',
     (SELECT count(*) - count(unit_price) FROM src_sale_item)),
    ('not_null', 'src_return_item', 'quantity',
     (SELECT count(*) - count(quantity) FROM src_return_item)),
    ('not_null', 'src_return_item', 'return_date',
     (SELECT count(*) - count(return_date) FROM src_return_item)),
    ('positive', 'src_sale_item', 'quantity',
     (SELECT count(*) FILTER (quantity <= 0) FROM src_sale_item)),
    ('positive', 'src_return_item', 'quantity',
     (SELECT count(*) FILTER (quantity <= 0) FROM src_return_item)),
    ('max_length', 'src_customer', 'email',
     (SELECT count(*) FILTER (length(email) > 150) FROM src_customer)),
    ('max_length', 'src_customer', 'phone',
     (SELECT count(*) FILTER (length(phone) > 20) FROM src_customer)),
    ('max_length', 'src_product', 'name',
     (SELECT count(*) FILTER (length(name) > 200) FROM src_product)),
    ('max_length', 'src_product', 'category',
     (SELECT count(*) FILTER (length(category) > 100) FROM src_product)),
    ('max_length', 'src_product', 'manufacturer',
     (SELECT count(*) FILTER (length(manufacturer) > 150) FROM src_product)),
    ('max_length', 'src_central_product', 'sku',
     (SELECT count(*) FILTER (length(sku) > 50) FROM src_central_product)),
    ('max_length', 'src_central_product', 'barcode',
     (SELECT count(*) FILTER (length(barcode) > 50) FROM src_central_product)),
    ('max_length', 'src_category', 'name',
     (SELECT count(*) FILTER (length(name) > 100) FROM src_category)),
    ('max_length', 'src_brand', 'name',
     (SELECT count(*) FILTER (length(name) > 150) FROM src_brand)),
    ('max_length', 'src_store', 'name',
     (SELECT count(*) FILTER (length(name) > 100) FROM src_store)),
    ('max_length', 'src_store', 'address',
     (SELECT count(*) FILTER (length(address) > 200) FROM src_store)),
    ('max_length', 'src_store', 'postal_code',
     (SELECT count(*) FILTER (length(postal_code) > 10) FROM src_store)),
    ('max_length', 'src_return_reason', 'reason',
     (SELECT count(*) FILTER (length(reason) > 100) FROM src_return_reason)),
    ('unique', 'src_customer', 'customer_id',
     (SELECT count(customer_id) - count(DISTINCT customer_id) FROM src_customer)),
    ('unique', 'src_product', 'product_id',
     (SELECT count(product_id) - count(DISTINCT product_id) FROM src_product)),
    ('unique', 'src_store', 'store_id',
     (SELECT count(store_id) - count(DISTINCT store_id) FROM src_store)),
    ('unique', 'src_city_zone', 'postal_code',
     (SELECT count(postal_code) - count(DISTINCT postal_code) FROM src_city_zone)),
    ('unique', 'src_sale_item', 'sale_item_id',
     (SELECT count(sale_item_id) - count(DISTINCT sale_item_id) FROM src_sale_item)),
    ('unique', 'src_return_item', 'return_id',
     (SELECT count(return_id) - count(DISTINCT return_id) FROM src_return_item)),
    ('max_length', 'src_customer', 'full_name',
     (SELECT count(*) FROM src_customer WHERE 310 < length(
          trim(concat_ws(' ', nullif(first_name, ''), nullif(last_name, ''), nullif(last_name2, '')), ' '))))
) rules(rule, table_name, column_name, violations)
