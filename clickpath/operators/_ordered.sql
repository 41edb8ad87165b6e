ordered AS (
    SELECT *, LAG(ts) OVER w AS prev_ts, LEAD(ts) OVER w AS next_ts
    FROM ev
    WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY ts, channel ASC NULLS LAST, event_name)
)
