-- Active workers reachable per channel.
WITH a AS (SELECT DISTINCT worker FROM service WHERE period_end >= 202301 AND worker IS NOT NULL),
w AS (SELECT w.* FROM worker w JOIN a ON a.worker = w.customer_id),
f AS (SELECT customer_id,
             COALESCE(regexp_replace(email_address, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') <> '' AND contains(regexp_replace(email_address, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '@'), false) AS email,
             COALESCE(regexp_replace(mobile_phone_no, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') <> '', false) AS mobile,
             COALESCE(regexp_replace(telephone1_no, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') <> '', false) AS phone,
             EXISTS (SELECT 1 FROM address x WHERE x.address_id = w.postal_address_id AND x.street IS NOT NULL) AS postal
      FROM w),
t AS (SELECT COUNT(DISTINCT customer_id) AS total FROM f),
c AS (
SELECT 'email' AS channel, COUNT(DISTINCT customer_id) FILTER (WHERE email) AS workers, (SELECT total FROM t) AS total FROM f
UNION ALL SELECT 'mobile', COUNT(DISTINCT customer_id) FILTER (WHERE mobile), (SELECT total FROM t) FROM f
UNION ALL SELECT 'phone', COUNT(DISTINCT customer_id) FILTER (WHERE phone), (SELECT total FROM t) FROM f
UNION ALL SELECT 'postal', COUNT(DISTINCT customer_id) FILTER (WHERE postal), (SELECT total FROM t) FROM f
)
SELECT channel, workers, total, round(workers * 100.0 / NULLIF(total, 0), 2) AS pct FROM c
