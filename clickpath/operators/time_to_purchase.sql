WITH {{events}}, {{waits}}
SELECT * EXCLUDE (event_name) FROM waits
