-- Employers per band of distinct workers.
WITH s AS (SELECT employer_id, COUNT(DISTINCT worker_id) AS n FROM employment_period
           WHERE employer_id IS NOT NULL GROUP BY employer_id)
SELECT CASE WHEN n = 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 10 THEN '6-10' WHEN n <= 50 THEN '11-50'
            WHEN n <= 100 THEN '51-100' ELSE '100+' END AS band,
       COUNT(*) AS employers, SUM(n)::BIGINT AS workers
FROM s GROUP BY 1
