WITH {{events}}, {{ordered}}, {{fixed_threshold}}, {{sessions}}, {{session_tab}}, {{activity}},
{{daily_conversions}}, {{daily_report}}
