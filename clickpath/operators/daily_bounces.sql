WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{activity}}
SELECT activity_date AS event_date, count(*)::BIGINT AS bounced_users
FROM activity WHERE pages_viewed = 1 GROUP BY activity_date
