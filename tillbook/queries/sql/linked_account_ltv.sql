WITH RECURSIVE accounts AS (
    SELECT user_id, sum(net) AS ltv, max(order_date) AS last_order FROM $customer_orders GROUP BY user_id
), cards AS (
    SELECT * FROM (SELECT DISTINCT user_id, loyalty_card FROM $lines WHERE loyalty_card <> '')
    WHERE user_id IN (SELECT user_id FROM accounts)
    QUALIFY count(*) OVER (PARTITION BY user_id) <= 20
), reachable AS (
    SELECT user_id, user_id AS relative FROM accounts
    UNION
    SELECT r.user_id, theirs.user_id
    FROM reachable r JOIN cards ours ON ours.user_id = r.relative JOIN cards theirs USING (loyalty_card)
)
SELECT user_id, household_id, count(*) OVER household AS household_accounts,
    (sum(ltv) OVER household)::DOUBLE AS household_ltv, max(last_order) OVER household AS household_last_order
FROM accounts JOIN (SELECT user_id, min(relative) AS household_id FROM reachable GROUP BY user_id) USING (user_id)
WINDOW household AS (PARTITION BY household_id)
