WITH exports AS (
    SELECT event_date, max(event_timestamp) AS latest FROM raw_events GROUP BY event_date
),
watermarks AS (
    SELECT event_date, max(latest) OVER (
        ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 259200000000 AS watermark
    FROM exports
),
{{events}},
on_time AS (
    SELECT ev.* FROM ev JOIN watermarks w USING (event_date) WHERE w.watermark IS NULL OR ev.ts >= w.watermark
),
ordered AS (
    SELECT *, LAG(ts) OVER w AS prev_ts, LEAD(ts) OVER w AS next_ts
    FROM on_time
    WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY ts, channel ASC NULLS LAST, event_name)
),
{{fixed_threshold}}, {{sessions}}, {{session_tab}}
SELECT user_pseudo_id, session_start_at, session_end_at, duration_seconds, event_count, opening_channel
FROM session_tab
WHERE ((SELECT max(latest) - 259200000000 FROM exports) - epoch_us(session_end_at)) // 1000000 > 4000
