-- Completeness of the account rows.
WITH active AS (SELECT DISTINCT worker FROM service WHERE period_end >= 202301 AND worker IS NOT NULL),
emp AS (SELECT DISTINCT e.* FROM employer e JOIN employment_period ep ON ep.employer_id = e.customer_id
        JOIN active a ON a.worker = ep.worker_id WHERE e.customer_id <> 23000),
acc AS (SELECT NULLIF(regexp_replace(e.trading_name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS name, e.abn::VARCHAR AS abn,
               NULLIF(regexp_replace(concat_ws(' ', b.street, b.street2), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS billing_street,
               regexp_replace(e.email_address, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS business_email
        FROM emp e LEFT JOIN address b ON b.address_id = e.address_id),
m AS (SELECT COUNT(*) AS total,
             SUM((COALESCE(regexp_replace(name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') = '')::INTEGER + (COALESCE(regexp_replace(abn, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') = '')::INTEGER
                 + (COALESCE(regexp_replace(billing_street, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') = '')::INTEGER
                 + (COALESCE(regexp_replace(business_email, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') = '')::INTEGER) AS missing FROM acc)
SELECT total, COALESCE(missing, 0)::BIGINT AS missing, CASE WHEN total = 0 THEN NULL ELSE (total - COALESCE(missing, 0)) / total END AS score FROM m
