-- Employers per year of first employed workers, placeholder dates left out.
SELECT year(first_employed_workers_date)::INTEGER AS year, COUNT(*) AS employers FROM employer
WHERE first_employed_workers_date > TIMESTAMP '1900-01-01' GROUP BY 1
