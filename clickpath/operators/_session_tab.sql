session_agg AS (
    SELECT user_pseudo_id, session_no, min(ts) AS s_start, max(ts) AS s_end,
           count(*)::BIGINT AS event_count,
           count(*) FILTER (WHERE event_name = 'purchase')::BIGINT AS purchases,
           sum(round(purchase_revenue_in_usd * 100)::BIGINT) AS revenue_cents
    FROM sessioned GROUP BY user_pseudo_id, session_no
),
opening AS (
    SELECT user_pseudo_id, session_no, channel, event_date, category FROM (
        SELECT user_pseudo_id, session_no, channel, event_date, category,
               row_number() OVER (PARTITION BY user_pseudo_id, session_no
                                  ORDER BY ts, channel ASC NULLS LAST, event_name,
                                           event_date, category ASC NULLS FIRST) AS rn
        FROM sessioned
    ) WHERE rn = 1
),
session_tab AS (
    SELECT a.user_pseudo_id, a.session_no,
           a.user_pseudo_id || '-' || a.session_no::VARCHAR AS session_id,
           make_timestamp(a.s_start) AS session_start_at,
           make_timestamp(a.s_end) AS session_end_at,
           ((a.s_end - a.s_start) // 1000000)::BIGINT AS duration_seconds,
           a.event_count, a.purchases, a.revenue_cents,
           o.channel AS opening_channel,
           ['1 Monday', '2 Tuesday', '3 Wednesday', '4 Thursday', '5 Friday', '6 Saturday', '7 Sunday'][
               isodow(strptime(o.event_date, '%Y%m%d')::DATE)] AS week_day,
           strptime(o.event_date, '%Y%m%d')::DATE AS opening_event_date,
           o.category AS opening_category,
           make_timestamp(a.s_start)::DATE AS start_date,
           make_timestamp(a.s_end)::DATE AS end_date
    FROM session_agg a JOIN opening o USING (user_pseudo_id, session_no)
)
