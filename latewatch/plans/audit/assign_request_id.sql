SELECT source_system, count(*) AS n_requests, count(*) FILTER (request_id IS NULL) AS n_generated,
       count(*) FILTER (request_id = '') AS n_empty,
       count(*) FILTER (request_id IN (SELECT request_id FROM raw_requests GROUP BY ALL HAVING count(*) > 1))
           AS n_shared
FROM raw_requests
GROUP BY source_system
