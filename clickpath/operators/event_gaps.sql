WITH {{events}}, {{ordered}}
SELECT user_pseudo_id, make_timestamp(ts) AS event_timestamp, event_name, channel,
       ((ts - prev_ts) // 1000000)::BIGINT AS inactivity_time,
       make_timestamp(next_ts) AS next_event_timestamp,
       ((next_ts - ts) // 1000000)::BIGINT AS time_difference
FROM ordered
