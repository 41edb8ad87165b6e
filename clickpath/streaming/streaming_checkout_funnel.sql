{{funnel_by_date}}
