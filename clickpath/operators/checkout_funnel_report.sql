WITH {{events}}, {{user_days}}
SELECT {{funnel_columns}}
FROM user_days
