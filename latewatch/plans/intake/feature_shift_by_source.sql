WITH training AS (
    SELECT place, name, list(x[place] ORDER BY x[place]) AS known,
           [known[(k * len(known) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM labelled_orders, features GROUP BY place, name
),
sent AS (
    SELECT source_system, place, list(x[place] ORDER BY x[place]) AS seen FROM valid_requests, features GROUP BY ALL
),
binned AS (
    SELECT *, [len([c FOR c IN cuts IF c < v]) FOR v IN seen] AS seen_bins,
           [len([c FOR c IN cuts IF c < v]) FOR v IN known] AS known_bins
    FROM sent JOIN training USING (place)
),
shares AS (
    SELECT *, [greatest(len([n FOR n IN seen_bins IF n = k]) / len(seen), 0.0001) FOR k IN range(10)] AS a,
           [greatest(len([n FOR n IN known_bins IF n = k]) / len(known), 0.0001) FOR k IN range(10)] AS b
    FROM binned
)
SELECT source_system, name AS field_name, len(seen) AS n_requests, seen[(len(seen) + 1) // 2] AS request_median,
       cuts[5] AS training_median, list_sum([(a[k] - b[k]) * ln(a[k] / b[k]) FOR k IN range(1, 11)]) AS stability_index
FROM shares
