SELECT customer_id,
       row_number() OVER (ORDER BY customer_id) AS customer_key,
       trim(concat_ws(' ', nullif(first_name, ''), nullif(last_name, ''), nullif(last_name2, '')), ' ') AS full_name,
       email,
       phone,
       created_at::DATE AS signup_date,
       year(created_at)::SMALLINT AS signup_year,
       strftime(created_at, '%Y-%m') AS signup_month
FROM src_customer
WHERE created_at IS NOT NULL
