WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{session_tab}}, {{activity}},
{{daily_conversions}},
{{daily_report}}
