WITH report AS ({{marketing_daily_report}}),
dates AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date FROM report
),
filled AS (
    SELECT event_date, coalesce(conversions, 0)::DOUBLE AS conversions, avg_purchase,
           coalesce(user_count, 0)::DOUBLE AS user_count, duration,
           coalesce(bounced_users, 0)::DOUBLE AS bounced_users
    FROM dates LEFT JOIN report USING (event_date)
),
long AS (
    SELECT * FROM filled UNPIVOT INCLUDE NULLS (
        value FOR metric IN (conversions, avg_purchase, user_count, duration, bounced_users))
),
usual AS (
    SELECT metric, isodow(event_date) AS dow, median(value) AS usual FROM long GROUP BY ALL
),
deviation AS (
    SELECT metric, dow, median(abs(value - usual)) AS deviation
    FROM long JOIN usual USING (metric) WHERE isodow(event_date) = dow GROUP BY ALL
)
SELECT l.event_date, l.metric, l.value, u.usual, d.deviation, abs(l.value - u.usual) > 5 * d.deviation AS unusual
FROM long l JOIN usual u ON u.metric = l.metric AND u.dow = isodow(l.event_date)
JOIN deviation d ON d.metric = l.metric AND d.dow = u.dow
