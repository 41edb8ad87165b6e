SELECT event_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE user_pseudo_id IS NULL)::BIGINT AS null_visitor_rows,
       (count(*) - count(DISTINCT r))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE strftime(make_timestamp(event_timestamp), '%Y%m%d') <> event_date)::BIGINT
           AS utc_date_mismatch_rows,
       count(*) FILTER (WHERE campaign NOT IN (SELECT campaign FROM channel_map))::BIGINT AS unmapped_campaign_rows,
       count(*) FILTER (WHERE event_name = 'purchase' AND coalesce(purchase_revenue_in_usd, 0) = 0)::BIGINT
           AS purchases_without_revenue
FROM raw_events r GROUP BY event_date
