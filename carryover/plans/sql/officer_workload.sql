-- Distinct counted members and visits per officer code.
WITH v AS (SELECT trim(assigned_to) AS officer_code, customer_id, field_officer_visit_id FROM visit_member
           WHERE assigned_to IS NOT NULL AND trim(assigned_to) <> ''),
last AS (SELECT worker, MAX(period_end) AS p FROM service WHERE worker IS NOT NULL GROUP BY worker)
SELECT v.officer_code,
       COUNT(DISTINCT CASE WHEN l.worker IS NULL OR l.p >= 202301 THEN v.customer_id END) AS members,
       COUNT(DISTINCT v.field_officer_visit_id) AS visits,
       v.officer_code IN (SELECT userid FROM staff WHERE userid IS NOT NULL) AS in_staff
FROM v LEFT JOIN last l ON l.worker = v.customer_id GROUP BY v.officer_code
