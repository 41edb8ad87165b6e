{{marketing_daily_report}}
