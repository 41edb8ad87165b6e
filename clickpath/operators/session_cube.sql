WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{session_tab}},
at_start AS (
    SELECT n.user_pseudo_id, n.session_no, min(n.category) AS category, min(n.country) AS country
    FROM sessioned n WHERE n.ts = n.session_start_us GROUP BY ALL
),
tab AS (
    SELECT t.opening_channel AS channel, t.week_day, a.category, a.country, t.purchases,
           t.revenue_cents, t.duration_seconds
    FROM session_tab t JOIN at_start a USING (user_pseudo_id, session_no)
)
SELECT channel, week_day, category, country,
       grouping(channel) = 1 AS all_channels, grouping(week_day) = 1 AS all_week_days,
       grouping(category) = 1 AS all_categories, grouping(country) = 1 AS all_countries,
       count(*)::BIGINT AS sessions, count(*) FILTER (WHERE purchases > 0)::BIGINT AS converting_sessions,
       coalesce(sum(revenue_cents), 0)::DOUBLE / 100::DOUBLE AS revenue,
       sum(duration_seconds)::DOUBLE / count(*)::DOUBLE AS average_session_duration
FROM tab GROUP BY CUBE (channel, week_day, category, country) HAVING count(*) > 0
