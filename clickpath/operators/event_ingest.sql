SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date,
       make_timestamp(event_timestamp) AS event_ts, event_name, user_pseudo_id,
       make_timestamp(user_first_touch_timestamp) AS user_first_touch_ts, campaign,
       purchase_revenue_in_usd, event_value_in_usd, transaction_id, category, operating_system, browser,
       browser_version, country, page_location, page_title
FROM raw_events
WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
  AND regexp_full_match(event_date, '[0-9]{8}')
  AND strftime(try_strptime(event_date, '%Y%m%d'), '%Y%m%d') = event_date
