WITH {{events}}, {{waits}}
SELECT country, count(*)::BIGINT AS purchases, avg(time_difference) AS avg_time_to_purchase,
       max(time_difference) AS max_time_to_purchase, count(DISTINCT event_date)::BIGINT AS days
FROM trimmed GROUP BY 1
