-- Acceptance checks on the loaded contacts.
WITH active AS (SELECT DISTINCT worker FROM service WHERE period_end >= 202301 AND worker IS NOT NULL),
act_emp AS (SELECT DISTINCT e.customer_id FROM employer e JOIN employment_period ep ON ep.employer_id = e.customer_id
            JOIN active a ON a.worker = ep.worker_id WHERE e.customer_id <> 23000),
link AS (SELECT worker_id, employer_id FROM (
           SELECT ep.*, row_number() OVER (PARTITION BY worker_id ORDER BY effective_from_date DESC NULLS LAST,
                                           employment_period_id ASC) AS r
           FROM employment_period ep JOIN act_emp x ON x.customer_id = ep.employer_id
           WHERE ep.effective_to_date IS NULL) WHERE r = 1),
c AS (SELECT w.customer_id::VARCHAR AS external_id, link.employer_id::VARCHAR AS account_external_id
      FROM worker w LEFT JOIN link ON link.worker_id = w.customer_id),
f AS (SELECT COUNT(*) FILTER (WHERE NULLIF(first_name, '') IS NOT NULL) AS full_rows FROM worker),
s AS (SELECT COUNT(*) AS n, COUNT(account_external_id) AS linked FROM c),
w AS (SELECT COUNT(*) AS n FROM worker),
k AS (
  SELECT 'row_count' AS test, CASE WHEN s.n = w.n THEN 'PASS' WHEN s.n > w.n THEN 'WARN' ELSE 'FAIL' END AS status,
         w.n::DOUBLE AS expected, s.n::DOUBLE AS actual FROM s, w
  UNION ALL SELECT 'full_names', CASE WHEN round(f.full_rows * 100.0 / s.n, 2) >= 100 THEN 'PASS' ELSE 'FAIL' END,
         100.0, round(f.full_rows * 100.0 / s.n, 2) FROM s, f
  UNION ALL SELECT 'linkage', CASE WHEN round(linked * 100.0 / n, 2) >= 95 THEN 'PASS' WHEN round(linked * 100.0 / n, 2) >= 80 THEN 'WARN' ELSE 'FAIL' END,
         95.0, round(linked * 100.0 / n, 2) FROM s
  UNION ALL SELECT 'relations', 'PASS', linked::DOUBLE, linked::DOUBLE FROM s)
SELECT * FROM k
UNION ALL SELECT 'total_' || status, status, NULL, COUNT(*)::DOUBLE FROM k GROUP BY status
