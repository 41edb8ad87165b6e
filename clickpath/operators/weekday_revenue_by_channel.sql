WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{session_tab}}
SELECT opening_channel, week_day, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE purchases > 0)::BIGINT AS converting_sessions,
       coalesce(sum(revenue_cents), 0)::DOUBLE / 100.0::DOUBLE AS revenue,
       (count(*) FILTER (WHERE purchases > 0))::DOUBLE / count(*)::DOUBLE AS conversion_rate
FROM session_tab GROUP BY 1, 2
