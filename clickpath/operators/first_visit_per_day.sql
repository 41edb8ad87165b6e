WITH {{events}}
SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date, user_pseudo_id,
       make_timestamp(min(ts)) AS visit_timestamp, count(*)::BIGINT AS events
FROM ev GROUP BY 1, 2
