-- Distinct workers, spell rows and workers with an open spell per employer.
SELECT employer_id, COUNT(DISTINCT worker_id) AS workers, COUNT(*) AS spells,
       COUNT(DISTINCT CASE WHEN effective_to_date IS NULL THEN worker_id END) AS open_workers
FROM employment_period WHERE employer_id IS NOT NULL GROUP BY employer_id
