-- Eight fields per worker with the employer of the latest open spell.
WITH s AS (SELECT worker_id, employer_id, row_number() OVER (PARTITION BY worker_id
             ORDER BY effective_from_date DESC NULLS LAST, employment_period_id) AS rn
           FROM employment_period WHERE effective_to_date IS NULL)
SELECT w.customer_id::VARCHAR AS external_id, NULLIF(w.first_name, '') AS first_name,
       COALESCE(NULLIF(w.surname, ''), 'Unknown') AS last_name, w.date_of_birth::DATE AS birthdate,
       NULLIF(w.email_address, '') AS email, NULLIF(w.telephone1_no, '') AS other_phone,
       NULLIF(w.mobile_phone_no, '') AS mobile, e.customer_id::VARCHAR AS account_external_id
FROM worker w LEFT JOIN s ON s.worker_id = w.customer_id AND s.rn = 1
LEFT JOIN employer e ON e.customer_id = s.employer_id
