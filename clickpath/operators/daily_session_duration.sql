WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{session_tab}}
SELECT start_date, count(*)::BIGINT AS sessions,
       sum(duration_seconds)::DOUBLE / count(duration_seconds)::DOUBLE AS duration
FROM session_tab GROUP BY start_date
