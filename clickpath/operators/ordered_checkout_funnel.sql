WITH steps AS (
    SELECT DISTINCT r.event_date, r.user_pseudo_id AS visitor, r.event_timestamp AS ts, s.step_no
    FROM raw_events r JOIN funnel_steps s USING (event_name)
    WHERE r.user_pseudo_id IS NOT NULL
),
paid AS (
    SELECT a.event_date, a.visitor, a.ts AS ship, min(p.ts) AS pay
    FROM steps a LEFT JOIN steps p
      ON p.visitor = a.visitor AND p.step_no = 2 AND p.ts BETWEEN a.ts AND a.ts + 4000000000
    WHERE a.step_no = 1
    GROUP BY ALL
),
attempts AS (
    SELECT a.event_date, a.visitor, a.ship, a.pay, min(b.ts) AS buy
    FROM paid a LEFT JOIN steps b
      ON b.visitor = a.visitor AND b.step_no = 3 AND b.ts BETWEEN a.pay AND a.ship + 4000000000
    GROUP BY ALL
),
visitors AS (
    SELECT event_date, visitor, count(pay) > 0 AS paid, min((buy - ship) // 60000000) AS minutes
    FROM attempts GROUP BY ALL
)
SELECT event_date, count(*)::BIGINT AS shipping_users_count,
       count(*) FILTER (WHERE paid)::BIGINT AS payment_users_count,
       count(minutes)::BIGINT AS purchase_users_count,
       CASE WHEN count(minutes) > 0 THEN
           ((200 * sum(minutes) + count(minutes)) // (2 * count(minutes)))::DOUBLE / 100::DOUBLE
       END AS checkout_minutes
FROM visitors GROUP BY event_date
