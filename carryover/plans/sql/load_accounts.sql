-- One account per active employer since 202301.
WITH active AS (SELECT DISTINCT worker FROM service WHERE period_end >= 202301 AND worker IS NOT NULL),
hc AS (SELECT ep.employer_id, COUNT(DISTINCT ep.worker_id) AS n FROM employment_period ep
       JOIN active a ON a.worker = ep.worker_id WHERE ep.employer_id IS NOT NULL GROUP BY ep.employer_id),
reg AS (SELECT * FROM (
          SELECT *, replace(australian_business_number, ' ', '') AS k,
                 row_number() OVER (PARTITION BY replace(australian_business_number, ' ', '')
                                    ORDER BY abn_registration_date_of_effect DESC NULLS LAST,
                                             main_industry_class_code ASC NULLS LAST, abn_status ASC NULLS LAST,
                                             main_industry_class ASC NULLS LAST) AS rn
          FROM registry) WHERE rn = 1)
SELECT e.customer_id::VARCHAR AS external_id, e.abn::VARCHAR AS abn, e.acn::VARCHAR AS acn,
       NULLIF(regexp_replace(e.trading_name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS name,
       CAST(e.employment_start_date AS DATE) AS employment_commenced,
       NULLIF(regexp_replace(concat_ws(' ', b.street, b.street2), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS billing_street, regexp_replace(b.suburb, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS billing_city,
       regexp_replace(b.state, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS billing_state, regexp_replace(b.postcode, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS billing_postcode, regexp_replace(b.country_code, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS billing_country,
       NULLIF(regexp_replace(concat_ws(' ', s.street, s.street2), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS shipping_street, regexp_replace(s.suburb, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS shipping_city,
       regexp_replace(s.state, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS shipping_state, regexp_replace(s.postcode, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS shipping_postcode, regexp_replace(s.country_code, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS shipping_country,
       COALESCE(e.address_id <> e.postal_address_id, false) AS postal_different,
       regexp_replace(e.email_address, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS business_email, hc.n AS employees,
       CASE WHEN e.owner_perform_tradework = 'Y' THEN true WHEN e.owner_perform_tradework = 'N' THEN false END AS owners_perform,
       r.abn_registration_date_of_effect AS registration_date,
       CASE r.abn_status WHEN 'Active' THEN 'Registered' WHEN 'Cancelled' THEN 'Cancelled' END AS status,
       r.main_industry_class_code::VARCHAR AS osca_code
FROM employer e JOIN hc ON hc.employer_id = e.customer_id
LEFT JOIN address b ON b.address_id = e.address_id
LEFT JOIN address s ON s.address_id = e.postal_address_id
LEFT JOIN reg r ON r.k = e.abn::VARCHAR
WHERE e.customer_id <> 23000
