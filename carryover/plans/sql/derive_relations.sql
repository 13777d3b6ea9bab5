-- One direct relation per linked contact.
WITH active AS (SELECT DISTINCT worker FROM service WHERE period_end >= 202301 AND worker IS NOT NULL),
act_emp AS (SELECT DISTINCT e.customer_id FROM employer e JOIN employment_period ep ON ep.employer_id = e.customer_id
            JOIN active a ON a.worker = ep.worker_id WHERE e.customer_id <> 23000),
link AS (SELECT worker_id, employer_id FROM (
           SELECT ep.*, row_number() OVER (PARTITION BY worker_id ORDER BY effective_from_date DESC NULLS LAST,
                                           employment_period_id ASC) AS r
           FROM employment_period ep JOIN act_emp x ON x.customer_id = ep.employer_id
           WHERE ep.effective_to_date IS NULL) WHERE r = 1)
SELECT link.employer_id::VARCHAR AS account_external_id, w.customer_id::VARCHAR AS contact_external_id,
       true AS is_direct, true AS is_active
FROM worker w JOIN link ON link.worker_id = w.customer_id
