WITH days AS (
    SELECT logged_at::DATE AS log_date, count(*) AS n_events, sum(n_rows - 1)::BIGINT AS n_copies,
           count(*) FILTER (make_timestamp(epoch_us(collected_at))::DATE > logged_at::DATE) AS n_after_midnight,
           list_sort(list((epoch_us(collected_at) - epoch_us(logged_at)) / 1e6)) AS delays
    FROM all_events JOIN (SELECT event_id, count(*) AS n_rows FROM audit_events GROUP BY ALL) USING (event_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(n_events * 50 + 99) // 100] AS p50_seconds,
       delays[(n_events * 99 + 99) // 100] AS p99_seconds, delays[-1] AS max_seconds
FROM days
