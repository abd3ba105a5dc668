SELECT year,
       replace(format('{:,}', n_orders), ',', '.') AS orders_text,
       replace(format('{:,} €', round(revenue)::BIGINT), ',', '.') AS revenue_text,
       replace(format('{:,} €', round(margin)::BIGINT), ',', '.') AS margin_text,
       coalesce(replace(margin_pct || ' %', '.', ','), '—') AS margin_pct_text
FROM annual_sales
