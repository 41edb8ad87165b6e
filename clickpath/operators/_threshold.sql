{{gap_stats}},
threshold AS (
    SELECT *, average_inactivity_time + 1.5::DOUBLE * stdev AS threshold FROM gap_stats
)
