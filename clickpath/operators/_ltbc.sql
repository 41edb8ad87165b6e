ltbc AS (
    SELECT p.user_pseudo_id, p.session_no, p.ts, p.purchase_revenue_in_usd, p.transaction_id,
           (SELECT t.channel FROM sessioned t
             WHERE t.user_pseudo_id = p.user_pseudo_id AND t.session_no = p.session_no
               AND t.channel IS NOT NULL AND t.ts <= p.ts
             ORDER BY t.ts DESC, t.channel DESC LIMIT 1) AS channel
    FROM sessioned p WHERE p.event_name = 'purchase'
)
