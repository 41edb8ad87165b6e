gaps AS (
    SELECT (ts - prev_ts) // 1000000 AS gap
    FROM ordered
    WHERE prev_ts IS NOT NULL
      AND make_timestamp(prev_ts)::DATE = make_timestamp(ts)::DATE
      AND (ts - prev_ts) // 1000000 <> 0
),
gap_sums AS (
    SELECT count(*)::BIGINT AS n, sum(gap)::HUGEINT AS s1, sum(gap::HUGEINT * gap::HUGEINT) AS s2
    FROM gaps
),
gap_stats AS (
    SELECT n AS gap_count,
           CASE WHEN n > 0 THEN s1::DOUBLE / n::DOUBLE END AS average_inactivity_time,
           CASE WHEN n >= 2
                THEN sqrt((n::HUGEINT * s2 - s1 * s1)::DOUBLE / (n::DOUBLE * (n - 1)::DOUBLE))
           END AS stdev
    FROM gap_sums
)
