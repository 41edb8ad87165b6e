WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}
SELECT user_pseudo_id, make_timestamp(ts) AS event_timestamp, event_name, campaign, channel,
       purchase_revenue_in_usd, session_no, user_pseudo_id || '-' || session_no::VARCHAR AS session_id,
       make_timestamp(session_start_us) AS session_start_at,
       make_timestamp(next_session_start_us) AS next_session_start_at
FROM sessioned
