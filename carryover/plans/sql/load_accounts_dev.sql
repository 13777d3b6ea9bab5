-- Every employer with four codes decoded.
WITH et AS (SELECT value, MAX(description) AS d FROM code WHERE code_set_id = (SELECT MIN(code_set_id) FROM code WHERE contains(lower(code_set_name), 'employer type')) GROUP BY value), wt AS (SELECT value, MAX(description) AS d FROM code WHERE code_set_id = (SELECT MIN(code_set_id) FROM code WHERE contains(lower(code_set_name), 'wsr type')) GROUP BY value), es AS (SELECT value, MAX(description) AS d FROM code WHERE code_set_id = (SELECT MIN(code_set_id) FROM code WHERE contains(lower(code_set_name), 'employer status')) GROUP BY value),
er AS (SELECT value, MAX(description) AS d FROM code WHERE code_set_id = (SELECT MIN(code_set_id) FROM code WHERE contains(lower(code_set_name), 'status reason')) GROUP BY value)
SELECT e.customer_id::VARCHAR AS external_id, NULLIF(regexp_replace(e.trading_name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS name,
       NULLIF(regexp_replace(concat_ws(' ', b.street, b.street2), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS billing_street, b.suburb AS billing_city,
       et.d AS business_entity_type, wt.d AS account_sub_status, es.d AS registration_status, er.d AS coverage_status,
       CASE WHEN e.owner_perform_tradework = 'Y' THEN true WHEN e.owner_perform_tradework = 'N' THEN false END AS owners_perform
FROM employer e LEFT JOIN address b ON b.address_id = e.address_id
LEFT JOIN et ON et.value = regexp_replace(e.employer_type_code, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')
LEFT JOIN wt ON wt.value = regexp_replace(e.wsr_type_code, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')
LEFT JOIN es ON es.value = regexp_replace(e.employer_status_code, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')
LEFT JOIN er ON er.value = regexp_replace(e.employer_reason_code, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')
