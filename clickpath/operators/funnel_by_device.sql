WITH {{events}}, {{user_days}}
SELECT category, {{funnel_columns}}
FROM placed_days GROUP BY 1
