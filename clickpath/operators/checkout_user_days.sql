WITH {{events}}, {{user_days}}
SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date, user_pseudo_id, make_timestamp(ship) AS shipping_at,
       make_timestamp(pay) AS payment_at, make_timestamp(buy) AS purchase_at
FROM user_days
