dur AS (
    SELECT start_date AS event_date,
           sum(duration_seconds)::DOUBLE / count(duration_seconds)::DOUBLE AS duration
    FROM session_tab GROUP BY 1
),
bounce AS (
    SELECT activity_date AS event_date, count(*)::BIGINT AS bounced_users
    FROM activity WHERE pages_viewed = 1 GROUP BY 1
)
SELECT c.event_date, c.conversions, c.avg_purchase, c.user_count, d.duration, b.bounced_users
FROM daily_conv c LEFT JOIN dur d USING (event_date) LEFT JOIN bounce b USING (event_date)
ORDER BY c.event_date
