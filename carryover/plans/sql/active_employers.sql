-- Active employers since 202301 with their distinct active workers.
WITH active AS (
    SELECT DISTINCT worker FROM service
    WHERE period_end >= 202301 AND worker IS NOT NULL
)
SELECT e.customer_id, COUNT(DISTINCT ep.worker_id) AS active_workers
FROM employer e
JOIN employment_period ep ON ep.employer_id = e.customer_id
JOIN active a ON a.worker = ep.worker_id
WHERE e.customer_id <> 23000
GROUP BY e.customer_id
