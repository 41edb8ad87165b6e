WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{session_tab}}
SELECT user_pseudo_id, session_no, session_id, session_start_at, session_end_at, duration_seconds,
       event_count, opening_channel, week_day, start_date
FROM session_tab
