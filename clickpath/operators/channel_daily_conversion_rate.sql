WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{session_tab}}
SELECT start_date, opening_channel, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE purchases > 0)::BIGINT AS converting_sessions,
       (count(*) FILTER (WHERE purchases > 0))::DOUBLE / count(*)::DOUBLE AS conversion_rate
FROM session_tab GROUP BY 1, 2
