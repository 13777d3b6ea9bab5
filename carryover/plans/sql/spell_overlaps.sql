-- Workers with two or more open spells.
WITH p AS (SELECT worker_id, employer_id, COUNT(*) AS n FROM employment_period WHERE effective_to_date IS NULL
           GROUP BY worker_id, employer_id)
SELECT worker_id, SUM(n)::BIGINT AS open_spells, COUNT(employer_id) AS employers,
       COALESCE(bool_or(employer_id IS NOT NULL AND n >= 2), false) AS same_employer
FROM p GROUP BY worker_id HAVING SUM(n) >= 2
