SELECT campaign, count(*)::BIGINT AS events, count(DISTINCT user_pseudo_id)::BIGINT AS visitors,
       make_timestamp(min(event_timestamp)) AS first_seen, make_timestamp(max(event_timestamp)) AS last_seen
FROM raw_events
WHERE campaign IS NOT NULL AND campaign NOT IN (SELECT campaign FROM channel_map)
GROUP BY 1
