touch_ranked AS (
    SELECT user_pseudo_id, session_no, ts, channel,
           row_number() OVER (PARTITION BY user_pseudo_id, session_no ORDER BY ts DESC, channel DESC) AS rn
    FROM sessioned WHERE channel IS NOT NULL
),
last_touch AS (
    SELECT user_pseudo_id, session_no, ts AS last_touch_us, channel FROM touch_ranked WHERE rn = 1
),
attributed AS (
    SELECT s.*, l.channel AS attributed_channel
    FROM sessioned s LEFT JOIN last_touch l USING (user_pseudo_id, session_no)
)
