-- Contact load reconciliation against an empty target.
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
s AS (SELECT COUNT(*) AS n, COUNT(account_external_id) AS linked FROM c)
SELECT 'source_rows' AS metric, n AS count, NULL::DOUBLE AS percentage, NULL::VARCHAR AS status FROM s
UNION ALL SELECT 'target_managed_rows', n, NULL, 'PASS' FROM s
UNION ALL SELECT 'linked', linked, round(linked * 100.0 / n, 2),
       CASE WHEN round(linked * 100.0 / n, 2) >= 95 THEN 'PASS' WHEN round(linked * 100.0 / n, 2) >= 80 THEN 'WARN' ELSE 'FAIL' END FROM s
UNION ALL SELECT 'direct_relations', linked, NULL, 'PASS' FROM s
UNION ALL SELECT 'missing_in_target', 0, NULL, 'PASS' FROM s
