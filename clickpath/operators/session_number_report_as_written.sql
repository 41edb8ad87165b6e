WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}
SELECT session_no AS session, NULL::VARCHAR AS campaign,
       count(DISTINCT user_pseudo_id)::BIGINT AS total_count,
       sum(round(purchase_revenue_in_usd * 100)::BIGINT)::DOUBLE
           / (count(purchase_revenue_in_usd) * 100)::DOUBLE AS avg_purchase,
       count(*) FILTER (WHERE event_name = 'purchase')::BIGINT AS conversions
FROM sessioned GROUP BY 1
