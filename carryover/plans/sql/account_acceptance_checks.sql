-- Acceptance checks on the loaded accounts.
WITH active AS (SELECT DISTINCT worker FROM service WHERE period_end >= 202301 AND worker IS NOT NULL),
emp AS (SELECT DISTINCT e.* FROM employer e JOIN employment_period ep ON ep.employer_id = e.customer_id
        JOIN active a ON a.worker = ep.worker_id WHERE e.customer_id <> 23000),
reg AS (SELECT * FROM (
          SELECT *, replace(australian_business_number, ' ', '') AS k,
                 row_number() OVER (PARTITION BY replace(australian_business_number, ' ', '')
                                    ORDER BY abn_registration_date_of_effect DESC NULLS LAST,
                                             main_industry_class_code ASC NULLS LAST, abn_status ASC NULLS LAST,
                                             main_industry_class ASC NULLS LAST) AS rn
          FROM registry) WHERE rn = 1),
acc AS (SELECT NULLIF(regexp_replace(e.trading_name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS name, e.abn, r.main_industry_class_code AS osca
        FROM emp e LEFT JOIN reg r ON r.k = e.abn::VARCHAR),
s AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE name IS NULL) AS blank, COUNT(abn) AS with_abn, COUNT(osca) AS osca FROM acc),
x AS (SELECT greatest(1, floor((SELECT COUNT(*) FROM employer) * 10 / 1000))::DOUBLE AS min_rows),
k AS (
  SELECT 'min_rows' AS test, CASE WHEN s.n >= x.min_rows THEN 'PASS' ELSE 'FAIL' END AS status, x.min_rows AS expected,
         s.n::DOUBLE AS actual FROM s, x
  UNION ALL SELECT 'blank_name', CASE WHEN blank = 0 THEN 'PASS' ELSE 'FAIL' END, 0.0, blank::DOUBLE FROM s
  UNION ALL SELECT 'abn_populated', CASE WHEN COALESCE(round(with_abn * 100.0 / NULLIF(n, 0), 2), 0) >= 90 THEN 'PASS' ELSE 'WARN' END,
         90.0, COALESCE(round(with_abn * 100.0 / NULLIF(n, 0), 2), 0) FROM s
  UNION ALL SELECT 'osca_empty', CASE WHEN osca = 0 THEN 'PASS' ELSE 'WARN' END, 0.0, osca::DOUBLE FROM s)
SELECT * FROM k
UNION ALL SELECT 'total_' || status, status, NULL, COUNT(*)::DOUBLE FROM k GROUP BY status
