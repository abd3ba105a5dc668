-- The cap is a whole number of twentieths of a cent, so bins are found in those units without rounding.
WITH spread AS (
    SELECT (cltv_predicted_12m * 2000)::BIGINT AS units,
           min(units) OVER () AS low,
           round(quantile_cont(units, 0.95) OVER ())::BIGINT - low AS width
    FROM cltv_rescore
),
counts AS (
    SELECT CASE WHEN width = 0 THEN 1 ELSE least(40 * (units - low) // width + 1, 40) END AS bin, count(*) AS n
    FROM spread
    GROUP BY 1
),
bins AS (
    SELECT unnest(generate_series(1, CASE WHEN width = 0 THEN 1 ELSE 40 END)) AS bin, *
    FROM (SELECT low, width, avg(units) / 2000 AS mean_cltv, median(units) / 2000 AS median_cltv
          FROM spread GROUP BY ALL)
)
SELECT bin::INTEGER AS bin,
       (low + width * (bin - 1) / 40) / 2000 AS bin_low,
       (low + width * bin / 40) / 2000 AS bin_high,
       coalesce(n, 0) AS n_customers,
       mean_cltv, median_cltv
FROM bins LEFT JOIN counts USING (bin)
