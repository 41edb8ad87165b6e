WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{ltbc}}
SELECT user_pseudo_id, session_no, make_timestamp(ts) AS event_timestamp, purchase_revenue_in_usd,
       transaction_id, channel
FROM ltbc
