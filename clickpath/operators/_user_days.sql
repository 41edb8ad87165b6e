funnel_events AS (
    SELECT * FROM ev WHERE event_name IN (SELECT event_name FROM funnel_steps)
),
user_days AS (
    SELECT event_date, user_pseudo_id, min(ts) FILTER (WHERE event_name = 'add_shipping_info') AS ship,
           min(ts) FILTER (WHERE event_name = 'add_payment_info') AS pay,
           min(ts) FILTER (WHERE event_name = 'purchase') AS buy
    FROM funnel_events GROUP BY ALL HAVING ship IS NOT NULL
),
placed_days AS (
    SELECT u.*,
           (SELECT min(e.category) FROM funnel_events e WHERE e.event_date = u.event_date
             AND e.user_pseudo_id = u.user_pseudo_id AND e.ts = u.ship
             AND e.event_name = 'add_shipping_info') AS category,
           (SELECT min(e.country) FROM funnel_events e WHERE e.event_date = u.event_date
             AND e.user_pseudo_id = u.user_pseudo_id AND e.ts = u.ship
             AND e.event_name = 'add_shipping_info') AS country
    FROM user_days u
)
