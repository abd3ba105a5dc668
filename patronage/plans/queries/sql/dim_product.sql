-- Ratios are taken between whole cents throughout these files, so that an exact half stays exact in a double.
SELECT product_id,
       row_number() OVER (ORDER BY product_id) AS product_key,
       product_name, sku, barcode, category_name, brand_name, manufacturer,
       price AS unit_price,
       coalesce(cost, round(price * 0.6, 2))::DECIMAL(10, 2) AS unit_cost,
       CASE WHEN price > 0 AND cost IS NULL THEN 40
            WHEN price > 0 THEN round(((price - cost) * 100)::BIGINT * 10000 / (price * 100)::BIGINT) / 100
       END::DECIMAL(20, 2) AS margin_pct,
       cost IS NULL AS cost_was_imputed
FROM (
    SELECT p.product_id, p.name AS product_name, m.sku, m.barcode, coalesce(c.name, p.category) AS category_name,
           b.name AS brand_name, p.manufacturer, coalesce(m.unit_price, p.price) AS price, m.unit_cost AS cost
    FROM src_product p
    LEFT JOIN src_central_product m USING (product_id)
    LEFT JOIN src_category c USING (category_id)
    LEFT JOIN src_brand b USING (brand_id)
)
WHERE product_name IS NOT NULL AND price IS NOT NULL
