WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{last_touch}}
SELECT user_pseudo_id, session_no, make_timestamp(ts) AS event_timestamp, event_name,
       purchase_revenue_in_usd, attributed_channel
FROM attributed
