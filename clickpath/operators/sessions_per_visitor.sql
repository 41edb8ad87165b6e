WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{session_tab}}
SELECT user_pseudo_id, count(*)::BIGINT AS sessions, sum(event_count)::BIGINT AS events,
       sum(purchases)::BIGINT AS purchases, min(session_start_at) AS first_session_at,
       max(session_start_at) AS last_session_at, sum(duration_seconds)::BIGINT AS total_duration_seconds
FROM session_tab GROUP BY 1
