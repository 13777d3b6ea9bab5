-- Rows and distinct returns after each cumulative filter.
WITH t AS (
  SELECT w.wsr_id,
         COALESCE(w.period_end >= 202301, false) AS f2,
         COALESCE(w.employer_id <> 23000, false) AS f3,
         w.employer_id IN (SELECT customer_id FROM employer WHERE customer_id IS NOT NULL) AS f4,
         w.date_received IS NOT NULL AS f5
  FROM wsr w)
SELECT 1 AS step, 'all' AS name, COUNT(*) AS rows, COUNT(DISTINCT wsr_id) AS returns FROM t
UNION ALL SELECT 2, 'period_since_cutoff', COUNT(*), COUNT(DISTINCT wsr_id) FROM t WHERE f2
UNION ALL SELECT 3, 'not_internal', COUNT(*), COUNT(DISTINCT wsr_id) FROM t WHERE f2 AND f3
UNION ALL SELECT 4, 'known_employer', COUNT(*), COUNT(DISTINCT wsr_id) FROM t WHERE f2 AND f3 AND COALESCE(f4, false)
UNION ALL SELECT 5, 'has_date', COUNT(*), COUNT(DISTINCT wsr_id) FROM t WHERE f2 AND f3 AND COALESCE(f4, false) AND f5
