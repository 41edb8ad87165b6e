ev AS (
    SELECT r.event_date, r.event_timestamp AS ts, r.event_name, r.user_pseudo_id, r.campaign,
           r.purchase_revenue_in_usd, r.event_value_in_usd, r.transaction_id, r.category,
           r.operating_system, r.browser, r.browser_version, r.country, r.page_location, m.channel
    FROM raw_events r LEFT JOIN channel_map m ON r.campaign = m.campaign
    WHERE r.user_pseudo_id IS NOT NULL AND r.event_timestamp IS NOT NULL
)
