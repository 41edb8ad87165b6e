activity AS (
    SELECT user_pseudo_id, session_no, make_timestamp(ts)::DATE AS activity_date,
           count(event_name)::BIGINT AS pages_viewed
    FROM sessioned
    WHERE event_name NOT IN ('session_start', 'first_visit')
    GROUP BY ALL
)
