WITH {{events}}, {{user_days}}
SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date, {{funnel_columns}}
FROM user_days GROUP BY 1
