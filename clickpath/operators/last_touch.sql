WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{last_touch}}
SELECT user_pseudo_id, session_no, user_pseudo_id || '-' || session_no::VARCHAR AS session_id,
       make_timestamp(last_touch_us) AS last_touch_at, channel
FROM last_touch
