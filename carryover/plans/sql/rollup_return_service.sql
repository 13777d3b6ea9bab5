-- Service totals per return beside the reported totals.
WITH s AS (SELECT wsr_id, COUNT(*) AS lines, SUM(days_worked) AS d, SUM(wages) AS w FROM (SELECT DISTINCT * FROM service) GROUP BY wsr_id)
SELECT r.wsr_id, COALESCE(s.lines, 0) AS lines, COALESCE(s.d, 0)::BIGINT AS total_days, COALESCE(s.w, 0) AS total_wages,
       r.employer_days AS reported_days, r.employer_total_wages AS reported_wages,
       COALESCE(COALESCE(s.d, 0) = r.employer_days, false) AS days_match
FROM wsr r LEFT JOIN s ON s.wsr_id = r.wsr_id
