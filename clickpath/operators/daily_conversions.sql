WITH {{events}}, {{daily_conversions}}
SELECT event_date, conversions, avg_purchase, user_count FROM daily_conv
