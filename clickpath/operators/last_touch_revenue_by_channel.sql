WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{ltbc}},
by_channel AS (
    SELECT channel, count(*)::BIGINT AS purchases,
           coalesce(sum(round(purchase_revenue_in_usd * 100)::BIGINT), 0) AS cents,
           count(DISTINCT user_pseudo_id)::BIGINT AS buyers
    FROM ltbc GROUP BY 1
),
total AS (SELECT sum(cents) AS total_cents FROM by_channel)
SELECT channel, purchases, cents::DOUBLE / 100.0::DOUBLE AS revenue, buyers,
       CASE WHEN total_cents <> 0 THEN cents::DOUBLE / total_cents::DOUBLE END AS revenue_share
FROM by_channel CROSS JOIN total
