-- The three measures of customer value whose quantiles are estimated.
SELECT customer_id, monetary_value, cltv_historic, cltv_predicted_12m
FROM cltv_rescore LEFT JOIN rfm_summary USING (customer_id)
