SELECT store_id,
       coalesce(nullif(district, ''), '—') AS district_text,
       replace(format('{:,} €', round(revenue)::BIGINT), ',', '.') AS revenue_text,
       CASE WHEN abs(revenue) >= 1000000 THEN replace(round(revenue * 0.000001, 2) || ' M €', '.', ',')
            WHEN abs(revenue) >= 1000 THEN replace(round(revenue * 0.001, 1) || ' k €', '.', ',')
            ELSE round(revenue) || ' €' END AS revenue_compact,
       replace(round(margin_pct, 1) || ' %', '.', ',') AS margin_text,
       replace(format('{:,}', n_orders), ',', '.') AS orders_text,
       translate(format('{:,.2f} €', round(avg_ticket, 2)::DOUBLE), ',.', '.,') AS ticket_text
FROM store_metrics
