WITH RECURSIVE pairs AS (
    SELECT DISTINCT user_pseudo_id AS visitor,
           CASE WHEN transaction_id <> '(not set)' AND trim(transaction_id, ' ') <> '' THEN transaction_id END AS ord
    FROM raw_events WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL
),
reached AS (
    SELECT visitor, visitor AS other FROM pairs
    UNION
    SELECT r.visitor, b.visitor FROM reached r
    JOIN pairs a ON a.visitor = r.other JOIN pairs b ON b.ord = a.ord
),
buyers AS (SELECT visitor, min(other) AS buyer_id FROM reached GROUP BY visitor),
totals AS (
    SELECT buyer_id, count(DISTINCT visitor)::BIGINT AS visitors, count(DISTINCT ord)::BIGINT AS orders
    FROM buyers JOIN pairs USING (visitor) GROUP BY buyer_id
)
SELECT visitor AS user_pseudo_id, buyer_id, visitors, orders FROM buyers JOIN totals USING (buyer_id)
