WITH {{events}}
SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date, user_pseudo_id, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_name = 'page_view')::BIGINT AS page_views,
       make_timestamp(min(ts)) AS first_event_at, make_timestamp(max(ts)) AS last_event_at,
       count(*) FILTER (WHERE event_name = 'add_shipping_info') > 0 AS has_shipping,
       count(*) FILTER (WHERE event_name = 'add_payment_info') > 0 AS has_payment,
       count(*) FILTER (WHERE event_name = 'purchase')::BIGINT AS purchases,
       round(coalesce(sum(purchase_revenue_in_usd) FILTER (WHERE event_name = 'purchase'), 0), 2) AS revenue,
       ((min(ts) FILTER (WHERE event_name = 'purchase') - min(ts)) // 60000000)::BIGINT AS minutes_to_first_purchase
FROM ev GROUP BY 1, 2
