SELECT customer_id,
       row_number() OVER ranking AS value_rank,
       cltv_predicted_12m,
       100 * value_rank / count(*) OVER () AS cum_pct_customers,
       100 * (sum(cltv_predicted_12m) OVER ranking)::DOUBLE / coalesce(nullif(sum(cltv_predicted_12m) OVER (), 0), 1)
           AS cum_pct_cltv
FROM cltv_rescore
WINDOW ranking AS (ORDER BY cltv_predicted_12m DESC, customer_id)
