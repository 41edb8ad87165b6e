buyer_days AS (
    SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date, user_pseudo_id, min(ts) AS visit,
           min(ts) FILTER (WHERE event_name = 'purchase') AS buy
    FROM ev GROUP BY 1, 2 HAVING buy IS NOT NULL
),
waits AS (
    SELECT b.event_date, user_pseudo_id, make_timestamp(b.visit) AS visit_timestamp,
           make_timestamp(b.buy) AS purchase_timestamp, e.event_name, e.event_value_in_usd, e.category,
           e.operating_system, e.browser, e.browser_version, e.country,
           ((b.buy - b.visit) // 60000000)::BIGINT AS time_difference
    FROM buyer_days b JOIN ev e USING (user_pseudo_id) WHERE e.ts = b.buy
),
wait_stats AS (
    SELECT avg(time_difference) AS average, stddev_samp(time_difference) AS standard_deviation FROM waits
),
trimmed AS (
    SELECT * FROM waits CROSS JOIN wait_stats
    WHERE event_value_in_usd > 0 AND time_difference < average + 2 * standard_deviation
)
