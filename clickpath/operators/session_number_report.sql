WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{last_touch}}
SELECT session_no AS session, attributed_channel AS campaign,
       count(DISTINCT user_pseudo_id)::BIGINT AS total_count,
       sum(round(purchase_revenue_in_usd * 100)::BIGINT)::DOUBLE
           / (count(purchase_revenue_in_usd) * 100)::DOUBLE AS avg_purchase,
       count(*) FILTER (WHERE event_name = 'purchase')::BIGINT AS conversions
FROM attributed GROUP BY 1, 2
