starts AS (
    SELECT o.*,
           (o.prev_ts IS NULL OR coalesce((o.ts - o.prev_ts) // 1000000 > t.threshold, false)) AS is_start
    FROM ordered o CROSS JOIN threshold t
),
numbered AS (
    SELECT *,
           sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (
               PARTITION BY user_pseudo_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
           )::BIGINT AS session_no
    FROM starts
),
session_bounds AS (
    SELECT user_pseudo_id, session_no, min(ts) AS start_us,
           LEAD(min(ts)) OVER (PARTITION BY user_pseudo_id ORDER BY session_no) AS next_us
    FROM numbered GROUP BY user_pseudo_id, session_no
),
sessioned AS (
    SELECT n.*, b.start_us AS session_start_us, b.next_us AS next_session_start_us
    FROM numbered n JOIN session_bounds b USING (user_pseudo_id, session_no)
)
