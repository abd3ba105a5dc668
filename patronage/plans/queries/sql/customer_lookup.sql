SELECT search_text, customer_id, label, coalesce(nullif(full_name, ''), '(sin nombre)') AS display_name,
       first_purchase, num_orders, cltv_historic, cltv_predicted_12m, alive_probability
FROM (SELECT *, customer_id || ' · ' || full_name AS label, unnest(['ÑA', '17']) AS search_text FROM cltv_rescore)
WHERE contains(lower(label), lower(search_text))
