WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{session_tab}}
SELECT t.session_id, t.user_pseudo_id, t.session_no, t.session_start_at,
       make_timestamp(b.next_us) AS next_session_start_at, t.week_day, t.opening_channel AS channel
FROM session_tab t JOIN session_bounds b USING (user_pseudo_id, session_no)
