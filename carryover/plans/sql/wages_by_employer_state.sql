-- Service lines by the state of the lodging employer's street address.
WITH l AS (SELECT DISTINCT ON (service_id) * FROM service)
SELECT NULLIF(upper(regexp_replace(a.state, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), '') AS state,
       count(*) AS lines, count(DISTINCT l.worker) AS workers, coalesce(sum(l.wages), 0)::DECIMAL(28,2) AS wages
FROM l LEFT JOIN wsr w ON w.wsr_id = l.wsr_id LEFT JOIN employer e ON e.customer_id = w.employer_id
LEFT JOIN address a ON a.address_id = e.address_id GROUP BY 1
