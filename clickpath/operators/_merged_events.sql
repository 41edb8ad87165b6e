merged AS (
    SELECT * FROM raw_events
    UNION ALL
    (SELECT event_date, event_timestamp, event_name, user_pseudo_id, user_first_touch_timestamp, campaign,
            purchase_revenue_in_usd, event_value_in_usd, transaction_id, category, operating_system, browser,
            browser_version, country, page_location, page_title
     FROM intraday_events
     EXCEPT
     SELECT * FROM raw_events)
),
ev AS (
    SELECT event_date, event_timestamp AS ts, event_name, user_pseudo_id, purchase_revenue_in_usd
    FROM merged
    WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
)
