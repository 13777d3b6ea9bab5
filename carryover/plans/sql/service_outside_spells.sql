-- Service lines per employer by whether the worker had a spell there in the month of service.
WITH l AS (SELECT DISTINCT * FROM service WHERE worker IS NOT NULL AND period_end % 100 BETWEEN 1 AND 12),
o AS (SELECT l.*, w.employer_id, make_timestamp(period_end // 100 + 0, l.period_end % 100, 1, 0, 0, 0) AS first
      FROM (SELECT * FROM l) l JOIN (SELECT wsr_id, employer_id FROM wsr WHERE employer_id IS NOT NULL) w USING (wsr_id)),
j AS (SELECT o.*, EXISTS (SELECT 1 FROM employment_period p WHERE p.worker_id = o.worker AND p.employer_id = o.employer_id) AS any_spell,
             EXISTS (SELECT 1 FROM employment_period p WHERE p.worker_id = o.worker AND p.employer_id = o.employer_id
                     AND (p.effective_from_date IS NULL OR p.effective_from_date < o.first + INTERVAL 1 MONTH)
                     AND (p.effective_to_date IS NULL OR p.effective_to_date >= o.first)) AS hit
      FROM o)
SELECT employer_id, count(*) AS lines, count(*) FILTER (hit) AS covered, count(*) FILTER (any_spell AND NOT hit) AS outside,
       count(*) FILTER (NOT any_spell) AS no_spell,
       coalesce(sum(wages) FILTER (NOT hit), 0)::DECIMAL(28,2) AS uncovered_wages
FROM j GROUP BY employer_id
