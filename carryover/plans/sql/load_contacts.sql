-- One contact per worker.
WITH active AS (SELECT DISTINCT worker FROM service WHERE period_end >= 202301 AND worker IS NOT NULL),
act_emp AS (SELECT DISTINCT e.customer_id FROM employer e JOIN employment_period ep ON ep.employer_id = e.customer_id
            JOIN active a ON a.worker = ep.worker_id WHERE e.customer_id <> 23000),
link AS (SELECT worker_id, employer_id FROM (
           SELECT ep.*, row_number() OVER (PARTITION BY worker_id ORDER BY effective_from_date DESC NULLS LAST,
                                           employment_period_id ASC) AS r
           FROM employment_period ep JOIN act_emp x ON x.customer_id = ep.employer_id
           WHERE ep.effective_to_date IS NULL) WHERE r = 1),
lang AS (SELECT TRY_CAST(trim(value) AS BIGINT) AS v, MAX(description) AS d FROM code WHERE code_set_id = 357
         AND TRY_CAST(trim(value) AS BIGINT) IS NOT NULL GROUP BY 1),
tit AS (SELECT value AS v, MAX(description) AS d FROM code WHERE code_set_id = 24 GROUP BY 1),
gen AS (SELECT value AS v, MAX(description) AS d FROM code WHERE code_set_id = 11 GROUP BY 1),
off AS (SELECT customer_id, regexp_replace(assigned_to, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS officer_code FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_when DESC NULLS FIRST,
                                       field_officer_visit_id DESC, assigned_to DESC) AS r
          FROM visit_member WHERE assigned_to IS NOT NULL) WHERE r = 1)
SELECT w.customer_id::VARCHAR AS external_id, NULLIF(w.first_name, '') AS first_name,
       COALESCE(NULLIF(w.surname, ''), 'Unknown') AS last_name, CAST(w.date_of_birth AS DATE) AS birthdate,
       l.d AS language, t.d AS title, g.d AS gender,
       COALESCE(trim(w.union_delegate_code) <> '0', false) AS union_delegate,
       NULLIF(w.email_address, '') AS email, NULLIF(w.telephone1_no, '') AS phone,
       NULLIF(w.telephone2_no, '') AS other_phone, NULLIF(w.mobile_phone_no, '') AS mobile,
       CASE WHEN m.street IS NOT NULL THEN concat_ws(' ', m.street, m.street2) END AS mailing_street,
       m.suburb AS mailing_city, m.state AS mailing_state, m.postcode AS mailing_postcode, m.country_code AS mailing_country,
       CASE WHEN o.street IS NOT NULL THEN concat_ws(' ', o.street, o.street2) END AS other_street,
       o.suburb AS other_city, o.state AS other_state, o.postcode AS other_postcode, o.country_code AS other_country,
       link.employer_id::VARCHAR AS account_external_id, off.officer_code
FROM worker w
LEFT JOIN lang l ON l.v = TRY_CAST(trim(w.language_code) AS BIGINT)
LEFT JOIN tit t ON t.v = w.title_code LEFT JOIN gen g ON g.v = w.gender_code
LEFT JOIN address m ON m.address_id = w.postal_address_id
LEFT JOIN address o ON o.address_id = w.address_id
LEFT JOIN link ON link.worker_id = w.customer_id
LEFT JOIN off ON off.customer_id = w.customer_id
