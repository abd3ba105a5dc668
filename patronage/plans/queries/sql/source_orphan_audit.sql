SELECT child_table, child_column, parent_table, n_rows, n_rows - n_filled AS n_null, n_orphans, n_missing_keys
FROM (
    SELECT 'src_sale', 'customer_id', 'src_customer',
           count(*), count(id), count(id) FILTER (orphan), count(DISTINCT id) FILTER (orphan)
    FROM (SELECT customer_id AS id, (id IN (SELECT customer_id FROM src_customer)) IS NOT TRUE AS orphan
          FROM src_sale)
    UNION ALL
    SELECT 'src_sale', 'store_id', 'src_store',
           count(*), count(id), count(id) FILTER (orphan), count(DISTINCT id) FILTER (orphan)
    FROM (SELECT store_id AS id, (id IN (SELECT store_id FROM src_store)) IS NOT TRUE AS orphan
          FROM src_sale)
    UNION ALL
    SELECT 'src_sale_item', 'sale_id', 'src_sale',
           count(*), count(id), count(id) FILTER (orphan), count(DISTINCT id) FILTER (orphan)
    FROM (SELECT sale_id AS id, (id IN (SELECT sale_id FROM src_sale)) IS NOT TRUE AS orphan
          FROM src_sale_item)
    UNION ALL
    SELECT 'src_sale_item', 'product_id', 'src_product',
           count(*), count(id), count(id) FILTER (orphan), count(DISTINCT id) FILTER (orphan)
    FROM (SELECT product_id AS id, (id IN (SELECT product_id FROM src_product)) IS NOT TRUE AS orphan
          FROM src_sale_item)
    UNION ALL
    SELECT 'src_sale_item', 'offer_id', 'src_offer',
           count(*), count(id), count(id) FILTER (orphan), count(DISTINCT id) FILTER (orphan)
    FROM (SELECT offer_id AS id, (id IN (SELECT offer_id FROM src_offer)) IS NOT TRUE AS orphan
          FROM src_sale_item)
    UNION ALL
    SELECT 'src_return_item', 'sale_item_id', 'src_sale_item',
           count(*), count(id), count(id) FILTER (orphan), count(DISTINCT id) FILTER (orphan)
    FROM (SELECT sale_item_id AS id, (id IN (SELECT sale_item_id FROM src_sale_item)) IS NOT TRUE AS orphan
          FROM src_return_item)
    UNION ALL
    SELECT 'src_return_item', 'reason_id', 'src_return_reason',
           count(*), count(id), count(id) FILTER (orphan), count(DISTINCT id) FILTER (orphan)
    FROM (SELECT reason_id AS id, (id IN (SELECT reason_id FROM src_return_reason)) IS NOT TRUE AS orphan
          FROM src_return_item)
    UNION ALL
    SELECT 'src_central_product', 'product_id', 'src_product',
           count(*), count(id), count(id) FILTER (orphan), count(DISTINCT id) FILTER (orphan)
    FROM (SELECT product_id AS id, (id IN (SELECT product_id FROM src_product)) IS NOT TRUE AS orphan
          FROM src_central_product)
    UNION ALL
    SELECT 'src_central_product', 'category_id', 'src_category',
           count(*), count(id), count(id) FILTER (orphan), count(DISTINCT id) FILTER (orphan)
    FROM (SELECT category_id AS id, (id IN (SELECT category_id FROM src_category)) IS NOT TRUE AS orphan
          FROM src_central_product)
    UNION ALL
    SELECT 'src_central_product', 'brand_id', 'src_brand',
           count(*), count(id), count(id) FILTER (orphan), count(DISTINCT id) FILTER (orphan)
    FROM (SELECT brand_id AS id, (id IN (SELECT brand_id FROM src_brand)) IS NOT TRUE AS orphan
          FROM src_central_product)
    UNION ALL
    SELECT 'src_store', 'postal_code', 'src_city_zone',
           count(*), count(id), count(id) FILTER (orphan), count(DISTINCT id) FILTER (orphan)
    FROM (SELECT postal_code AS id, (id IN (SELECT postal_code FROM src_city_zone)) IS NOT TRUE AS orphan
          FROM src_store)
) links(child_table, child_column, parent_table, n_rows, n_filled, n_orphans, n_missing_keys)
