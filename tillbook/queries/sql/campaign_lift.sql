WITH trials AS (
    SELECT user_id, sent_on, bool_and(held_out) AS held_out
    FROM discount_campaigns WHERE sent_on <= DATE '2026-02-13' GROUP BY user_id, sent_on
), spends AS (
    SELECT sent_on, held_out,
        coalesce(sum(net) FILTER (order_date - sent_on BETWEEN -27 AND 0), 0) AS past,
        coalesce(sum(net) FILTER (order_date - sent_on BETWEEN 1 AND 28), 0) AS actual
    FROM trials LEFT JOIN $orders USING (user_id) GROUP BY user_id, sent_on, held_out
), arms AS (
    SELECT sent_on, held_out, count(*) AS n, sum(actual)::DOUBLE / n AS mean, sum(past)::DOUBLE / n AS mean_before,
        var_samp(actual::DOUBLE) / n AS noise
    FROM spends GROUP BY sent_on, held_out
)
SELECT sent_on, coalesce(s.n, 0) AS sent_customers, coalesce(h.n, 0) AS held_out_customers,
    s.mean AS sent_mean, h.mean AS held_out_mean, s.mean - h.mean AS lift, sqrt(s.noise + h.noise) AS standard_error,
    lift * s.n AS extra_revenue, s.mean_before - h.mean_before AS prior_gap
FROM (FROM arms WHERE NOT held_out) s FULL JOIN (FROM arms WHERE held_out) h USING (sent_on)
