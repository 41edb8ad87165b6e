WITH visitors AS (
    SELECT user_pseudo_id,
           date_trunc('week', make_timestamp(least(min(event_timestamp), min(user_first_touch_timestamp))))::DATE
               AS cohort_week
    FROM raw_events WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
),
sizes AS (SELECT cohort_week, count(*)::BIGINT AS cohort_visitors FROM visitors GROUP BY cohort_week),
active AS (
    SELECT v.cohort_week, date_trunc('week', make_timestamp(r.event_timestamp))::DATE AS week,
           count(DISTINCT user_pseudo_id)::BIGINT AS active_visitors
    FROM raw_events r JOIN visitors v USING (user_pseudo_id) GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::BIGINT AS week_no, cohort_visitors, active_visitors,
       active_visitors / cohort_visitors AS retention
FROM active JOIN sizes USING (cohort_week)
