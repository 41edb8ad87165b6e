WITH {{events}}, {{ordered}}, {{gap_stats}},
ks AS (SELECT unnest([1.0, 1.5, 2.0, 3.0])::DOUBLE AS k),
thr AS (SELECT k, average_inactivity_time + k * stdev AS threshold FROM ks CROSS JOIN gap_stats),
flags AS (
    SELECT t.k, t.threshold, o.user_pseudo_id, o.ts,
           (o.prev_ts IS NULL OR coalesce((o.ts - o.prev_ts) // 1000000 > t.threshold, false)) AS is_start
    FROM ordered o CROSS JOIN thr t
),
numbered AS (
    SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (
        PARTITION BY k, user_pseudo_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ) AS session_no
    FROM flags
),
sess AS (
    SELECT k, threshold, user_pseudo_id, session_no, (max(ts) - min(ts)) // 1000000 AS duration
    FROM numbered GROUP BY ALL
)
SELECT k, threshold, count(*)::BIGINT AS sessions,
       sum(duration)::DOUBLE / count(duration)::DOUBLE AS mean_duration_seconds
FROM sess GROUP BY k, threshold
