WITH {{events}}, {{waits}}
SELECT event_date, count(*)::BIGINT AS purchases, avg(time_difference) AS avg_time_to_purchase
FROM trimmed GROUP BY 1
