WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{session_tab}}
SELECT opening_category AS category, week_day, count(*)::BIGINT AS sessions_count,
       sum(duration_seconds)::DOUBLE / count(duration_seconds)::DOUBLE AS average_session_duration
FROM session_tab GROUP BY 1, 2
