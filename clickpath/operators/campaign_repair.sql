WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{session_tab}},
listed AS (
    SELECT regexp_replace(lower(campaign), '[^\p{L}\p{Nd}]', '', 'g') AS spelling,
           min(campaign) AS listed_campaign, min(channel) AS channel
    FROM channel_map GROUP BY 1 HAVING spelling != '' AND count(DISTINCT channel) = 1
),
gained AS (
    SELECT n.campaign, count(DISTINCT t.session_id) AS sessions
    FROM session_tab t JOIN sessioned n USING (user_pseudo_id, session_no)
    WHERE t.opening_channel IS NULL AND n.ts = n.session_start_us GROUP BY 1
)
SELECT r.campaign, l.listed_campaign, l.channel, count(*)::BIGINT AS events,
       coalesce(any_value(g.sessions), 0)::BIGINT AS sessions_gained
FROM raw_events r
JOIN listed l ON l.spelling = regexp_replace(lower(r.campaign), '[^\p{L}\p{Nd}]', '', 'g')
LEFT JOIN gained g ON g.campaign = r.campaign
WHERE r.campaign NOT IN (SELECT campaign FROM channel_map)
GROUP BY 1, 2, 3
