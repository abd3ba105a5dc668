SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key,
       full_date,
       year(full_date)::SMALLINT AS year,
       quarter(full_date)::SMALLINT AS quarter,
       month(full_date)::SMALLINT AS month,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre',
        'Diciembre'][month(full_date)] AS month_name,
       week(full_date)::SMALLINT AS week_of_year,
       day(full_date)::SMALLINT AS day_of_month,
       isodow(full_date)::SMALLINT AS day_of_week,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(full_date)] AS day_name,
       isodow(full_date) >= 6 AS is_weekend,
       strftime(full_date, '%Y-%m') AS year_month,
       count(DISTINCT sale_id) AS n_orders,
       coalesce(sum(net_amount), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT unnest(range(DATE '2019-01-01', DATE '2027-01-01', INTERVAL 1 DAY))::DATE AS full_date)
LEFT JOIN sale_lines ON sale_day = full_date
GROUP BY full_date
