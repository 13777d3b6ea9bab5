-- Each worker's current employer.
WITH o AS (SELECT * FROM employment_period WHERE effective_to_date IS NULL AND employer_id IS NOT NULL),
b AS (SELECT worker_id, employer_id, effective_from_date FROM (
        SELECT *, row_number() OVER (PARTITION BY worker_id ORDER BY effective_from_date DESC NULLS LAST,
                                     employment_period_id ASC) AS r FROM o) WHERE r = 1),
n AS (SELECT worker_id, COUNT(*) AS open_spells FROM o GROUP BY worker_id)
SELECT w.customer_id, b.employer_id, b.effective_from_date, COALESCE(n.open_spells, 0) AS open_spells
FROM worker w LEFT JOIN b ON b.worker_id = w.customer_id LEFT JOIN n ON n.worker_id = w.customer_id
