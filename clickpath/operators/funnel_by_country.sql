WITH {{events}}, {{user_days}}
SELECT country, {{funnel_columns}}
FROM placed_days GROUP BY 1
