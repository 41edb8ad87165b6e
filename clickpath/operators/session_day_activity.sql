WITH {{events}}, {{ordered}}, {{threshold}}, {{sessions}}, {{activity}}
SELECT user_pseudo_id, session_no, activity_date, pages_viewed FROM activity
