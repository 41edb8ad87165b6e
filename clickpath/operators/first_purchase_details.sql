WITH {{events}}, {{waits}}
SELECT * EXCLUDE (visit_timestamp, time_difference) FROM waits
