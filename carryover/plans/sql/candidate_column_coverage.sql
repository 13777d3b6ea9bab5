-- Cohort coverage of worker phone and e-mail columns.
WITH c AS (SELECT DISTINCT worker AS customer_id FROM service WHERE period_end >= 202301 AND worker IS NOT NULL),
j AS (SELECT c.customer_id, w.* EXCLUDE (customer_id) FROM c LEFT JOIN worker w ON w.customer_id = c.customer_id)
SELECT 'email_address' AS column_name, COUNT(*) AS cohort, COUNT(*) FILTER (WHERE COALESCE(regexp_replace(email_address, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') <> '') AS populated,
       round(COUNT(*) FILTER (WHERE COALESCE(regexp_replace(email_address, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') <> '') * 100.0 / COUNT(*), 2) AS pct FROM j
UNION ALL
SELECT 'telephone1_no' AS column_name, COUNT(*) AS cohort, COUNT(*) FILTER (WHERE COALESCE(regexp_replace(telephone1_no, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') <> '') AS populated,
       round(COUNT(*) FILTER (WHERE COALESCE(regexp_replace(telephone1_no, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') <> '') * 100.0 / COUNT(*), 2) AS pct FROM j
UNION ALL
SELECT 'telephone2_no' AS column_name, COUNT(*) AS cohort, COUNT(*) FILTER (WHERE COALESCE(regexp_replace(telephone2_no, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') <> '') AS populated,
       round(COUNT(*) FILTER (WHERE COALESCE(regexp_replace(telephone2_no, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') <> '') * 100.0 / COUNT(*), 2) AS pct FROM j
UNION ALL
SELECT 'mobile_phone_no' AS column_name, COUNT(*) AS cohort, COUNT(*) FILTER (WHERE COALESCE(regexp_replace(mobile_phone_no, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') <> '') AS populated,
       round(COUNT(*) FILTER (WHERE COALESCE(regexp_replace(mobile_phone_no, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') <> '') * 100.0 / COUNT(*), 2) AS pct FROM j
