-- Register enrichment of active employers.
WITH active AS (SELECT DISTINCT worker FROM service WHERE period_end >= 202301 AND worker IS NOT NULL),
emp AS (SELECT DISTINCT e.customer_id, e.abn FROM employer e JOIN employment_period ep ON ep.employer_id = e.customer_id
        JOIN active a ON a.worker = ep.worker_id WHERE e.customer_id <> 23000),
j AS (SELECT e.customer_id, e.abn, r.australian_business_number IS NOT NULL AS hit,
             (r.abn_registration_date_of_effect IS NOT NULL OR r.abn_status IS NOT NULL OR r.main_industry_class_code IS NOT NULL) AS filled
      FROM emp e LEFT JOIN registry r ON replace(r.australian_business_number, ' ', '') = e.abn::VARCHAR),
p AS (SELECT customer_id, ANY_VALUE(abn IS NOT NULL AND abn <> 0) AS with_abn, COUNT(*) FILTER (WHERE hit) AS matches,
             COALESCE(bool_or(filled AND hit), false) AS filled FROM j GROUP BY customer_id),
m AS (SELECT COUNT(*) AS employers, COUNT(*) FILTER (WHERE with_abn) AS with_abn, SUM(matches) AS matched_rows,
             COUNT(*) FILTER (WHERE matches > 0) AS matched, COUNT(*) FILTER (WHERE matches > 0 AND NOT filled) AS matched_empty,
             COUNT(*) FILTER (WHERE with_abn AND matches = 0) AS keyed_not_enriched FROM p)
SELECT 'employers' AS metric, employers AS count, round(employers * 100.0 / employers, 2) AS pct FROM m
UNION ALL SELECT 'with_abn', with_abn, round(with_abn * 100.0 / employers, 2) FROM m
UNION ALL SELECT 'matched_rows', COALESCE(matched_rows, 0)::BIGINT, round(COALESCE(matched_rows, 0) * 100.0 / employers, 2) FROM m
UNION ALL SELECT 'matched', matched, round(matched * 100.0 / employers, 2) FROM m
UNION ALL SELECT 'matched_empty', matched_empty, round(matched_empty * 100.0 / employers, 2) FROM m
UNION ALL SELECT 'keyed_not_enriched', keyed_not_enriched, round(keyed_not_enriched * 100.0 / employers, 2) FROM m
