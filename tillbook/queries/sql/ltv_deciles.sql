WITH ranked AS (
    SELECT sum(net) AS ltv,
        ceil(10 * row_number() OVER (ORDER BY sum(net) DESC, user_id) / count(*) OVER ())::INT AS decile
    FROM $customer_orders GROUP BY user_id
)
SELECT decile, count(*) AS customers, min(ltv)::DOUBLE AS min_ltv, max(ltv)::DOUBLE AS max_ltv,
    sum(ltv)::DOUBLE AS revenue,
    revenue / nullif(sum(sum(ltv)) OVER (), 0)::DOUBLE AS revenue_share,
    (sum(sum(ltv)) OVER (ORDER BY decile))::DOUBLE / nullif(sum(sum(ltv)) OVER (), 0)::DOUBLE AS cumulative_share
FROM ranked GROUP BY decile
