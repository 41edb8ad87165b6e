{{daily_time_to_purchase}}
