-- Purchases expected within 30, 60, ..., 360 and 365 days under the saved purchase model. The hypergeometric series
-- is summed in its published form, term by term in logarithms.
SELECT customer_id, days,
       alive * (x + 2.4) / -0.6 * (1 - fsum(exp(
           lgamma(x + 0.6 + j) - lgamma(x + 0.6) + lgamma(x + 3 + j) - lgamma(x + 3)
           - lgamma(x + 2.4 + j) + lgamma(x + 2.4) - lgamma(j + 1) + j * ln(z) + (x + 0.6) * ln(1 - z)
       ))) AS purchases
FROM (
    SELECT *, unnest(range((40 + (2 * x + 60) * z / (1 - z))::BIGINT)) AS j
    FROM (
        SELECT customer_id, frequency::DOUBLE AS x, alive_probability AS alive, days,
               days / (70 + customer_age_days + days) AS z
        FROM (SELECT *, unnest(range(30, 361, 30) || [365]) AS days FROM alive_scores)
    )
)
GROUP BY customer_id, days, alive, x
