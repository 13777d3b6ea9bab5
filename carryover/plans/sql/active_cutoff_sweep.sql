-- Active employers and workers for each cutoff period.
WITH cutoffs(cutoff) AS (VALUES (202101), (202201), (202301), (202401), (202407), (202412)),
emp AS (
    SELECT c.cutoff, COUNT(DISTINCT e.customer_id) AS employers
    FROM cutoffs c
    JOIN service s ON s.period_end >= c.cutoff AND s.worker IS NOT NULL
    JOIN employment_period ep ON ep.worker_id = s.worker
    JOIN employer e ON e.customer_id = ep.employer_id AND e.customer_id <> 23000
    GROUP BY c.cutoff
),
wrk AS (
    SELECT c.cutoff, COUNT(DISTINCT s.worker) AS workers
    FROM cutoffs c JOIN service s ON s.period_end >= c.cutoff
    GROUP BY c.cutoff
)
SELECT c.cutoff::INTEGER AS cutoff, COALESCE(emp.employers, 0) AS employers, COALESCE(wrk.workers, 0) AS workers
FROM cutoffs c LEFT JOIN emp USING (cutoff) LEFT JOIN wrk USING (cutoff)
