WITH {{events}}, {{waits}}
SELECT (SELECT count(*) FROM waits)::BIGINT AS rows, average, standard_deviation,
       average + 2 * standard_deviation AS cutoff
FROM wait_stats
