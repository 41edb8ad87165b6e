WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}
SELECT user_pseudo_id, session_no, make_timestamp(ts) AS event_timestamp, event_name, channel,
       row_number() OVER (PARTITION BY user_pseudo_id, session_no
                          ORDER BY ts DESC, channel DESC, event_name DESC)::BIGINT AS touch_rank
FROM sessioned WHERE channel IS NOT NULL
