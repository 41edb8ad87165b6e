WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{session_tab}}, {{activity}}
SELECT t.opening_channel, count(*)::BIGINT AS session_days,
       count(*) FILTER (WHERE a.pages_viewed = 1)::BIGINT AS bounced,
       (count(*) FILTER (WHERE a.pages_viewed = 1))::DOUBLE / count(*)::DOUBLE AS bounce_rate
FROM activity a JOIN session_tab t USING (user_pseudo_id, session_no)
GROUP BY 1
