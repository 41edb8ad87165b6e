daily_conv AS (
    SELECT make_timestamp(ts)::DATE AS event_date,
           count(*) FILTER (WHERE event_name = 'purchase')::BIGINT AS conversions,
           CASE WHEN count(purchase_revenue_in_usd) > 0 THEN
               (sign(sum(round(purchase_revenue_in_usd * 100)::BIGINT))
                * ((2 * abs(sum(round(purchase_revenue_in_usd * 100)::BIGINT)) + count(purchase_revenue_in_usd))
                   // (2 * count(purchase_revenue_in_usd))))::DOUBLE / 100.0::DOUBLE
           END AS avg_purchase,
           count(DISTINCT user_pseudo_id)::BIGINT AS user_count
    FROM ev GROUP BY 1
)
