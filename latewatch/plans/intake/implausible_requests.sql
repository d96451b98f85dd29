WITH usual AS (
    SELECT place, name, sorted[(len(sorted) + 99) // 100] AS usual_from,
           sorted[(len(sorted) * 99 + 99) // 100] AS usual_to
    FROM (SELECT place, name, list(x[place] ORDER BY x[place]) AS sorted FROM labelled_orders, features GROUP BY ALL)
)
SELECT intake_id, source_system, order_id, name AS field_name, x[place] AS value, usual_from, usual_to
FROM valid_requests, usual
WHERE value < usual_from - (usual_to - usual_from) OR value > usual_to + (usual_to - usual_from)
