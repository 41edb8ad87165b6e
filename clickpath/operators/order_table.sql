SELECT transaction_id, min(user_pseudo_id) AS user_pseudo_id, make_timestamp(min(event_timestamp)) AS ordered_at,
       min(purchase_revenue_in_usd) AS revenue, count(*)::BIGINT AS purchase_events
FROM raw_events
WHERE event_name = 'purchase' AND transaction_id <> '(not set)' AND NOT regexp_full_match(transaction_id, ' *')
GROUP BY transaction_id
HAVING count(DISTINCT (coalesce(user_pseudo_id, ''), user_pseudo_id IS NULL,
                       coalesce(purchase_revenue_in_usd, 0), purchase_revenue_in_usd IS NULL)) = 1
