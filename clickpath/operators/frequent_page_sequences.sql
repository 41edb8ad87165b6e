WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}},
views AS (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, session_no ORDER BY ts, page) AS place
    FROM (SELECT DISTINCT user_pseudo_id, session_no, ts, regexp_extract(page_location, '^[^?#]*') AS page
          FROM sessioned WHERE event_name = 'page_view' AND page_location IS NOT NULL)
),
total AS (SELECT count(DISTINCT (user_pseudo_id, session_no)) AS n FROM views),
one AS (
    SELECT user_pseudo_id, session_no, [page] AS pages, min(place) AS place FROM views GROUP BY user_pseudo_id, session_no, page
    QUALIFY count(*) OVER (PARTITION BY page) * 100 >= (SELECT n FROM total)
),
two AS (
    SELECT s.user_pseudo_id, s.session_no, list_append(s.pages, v.page) AS pages, min(v.place) AS place
    FROM one s JOIN views v ON v.user_pseudo_id = s.user_pseudo_id AND v.session_no = s.session_no AND v.place > s.place
    GROUP BY s.user_pseudo_id, s.session_no, s.pages, v.page QUALIFY count(*) OVER (PARTITION BY s.pages, v.page) * 100 >= (SELECT n FROM total)
),
three AS (
    SELECT s.user_pseudo_id, s.session_no, list_append(s.pages, v.page) AS pages, min(v.place) AS place
    FROM two s JOIN views v ON v.user_pseudo_id = s.user_pseudo_id AND v.session_no = s.session_no AND v.place > s.place
    GROUP BY s.user_pseudo_id, s.session_no, s.pages, v.page QUALIFY count(*) OVER (PARTITION BY s.pages, v.page) * 100 >= (SELECT n FROM total)
),
four AS (
    SELECT s.user_pseudo_id, s.session_no, list_append(s.pages, v.page) AS pages, min(v.place) AS place
    FROM three s JOIN views v ON v.user_pseudo_id = s.user_pseudo_id AND v.session_no = s.session_no AND v.place > s.place
    GROUP BY s.user_pseudo_id, s.session_no, s.pages, v.page QUALIFY count(*) OVER (PARTITION BY s.pages, v.page) * 100 >= (SELECT n FROM total)
)
SELECT pages, count(*)::BIGINT AS sessions, count(*) / (SELECT n FROM total) AS share
FROM (FROM two UNION ALL FROM three UNION ALL FROM four) GROUP BY pages
