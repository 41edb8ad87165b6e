WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{activity}}
SELECT activity_date AS event_date, count(*)::BIGINT AS session_days,
       count(*) FILTER (WHERE pages_viewed = 1)::BIGINT AS bounced,
       (count(*) FILTER (WHERE pages_viewed = 1))::DOUBLE / count(*)::DOUBLE AS bounce_rate
FROM activity GROUP BY activity_date
