WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}},
views AS (
    SELECT DISTINCT user_pseudo_id, session_no, ts, regexp_extract(page_location, '^[^?#]*') AS page
    FROM sessioned WHERE event_name = 'page_view' AND page_location IS NOT NULL
),
moves AS (
    SELECT session_no, user_pseudo_id, page AS from_page,
           lead(page) OVER (PARTITION BY user_pseudo_id, session_no ORDER BY ts, page) AS to_page
    FROM views
)
SELECT from_page, to_page, count(*)::BIGINT AS transitions,
       count(DISTINCT (user_pseudo_id, session_no))::BIGINT AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves GROUP BY from_page, to_page
