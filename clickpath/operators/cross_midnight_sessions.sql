WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{session_tab}}
SELECT start_date, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE end_date > start_date)::BIGINT AS crossing,
       (count(*) FILTER (WHERE end_date > start_date))::DOUBLE / count(*)::DOUBLE AS crossing_share,
       count(*) FILTER (WHERE opening_event_date <> start_date)::BIGINT AS local_date_differs
FROM session_tab GROUP BY 1
