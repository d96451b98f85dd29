-- The number of files is left out, since that of an open day depends on the batches.
SELECT logged_at::DATE AS log_date, count(*) AS n_events, count(DISTINCT request_id) AS n_request_ids,
       make_timestamp(epoch_us(max(collected_at))) AS last_collected_at,
       max(log_date) OVER () - log_date >= 2 AS is_closed
FROM all_events GROUP BY log_date
