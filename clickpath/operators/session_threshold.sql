WITH {{events}}, {{ordered}}, {{threshold}}
SELECT gap_count, average_inactivity_time, stdev, threshold FROM threshold
