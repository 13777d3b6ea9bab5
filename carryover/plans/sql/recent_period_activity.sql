-- Returns and distinct employers for the twelve latest periods.
SELECT period_end, COUNT(*) AS returns, COUNT(DISTINCT employer_id) AS employers
FROM wsr WHERE period_end IS NOT NULL GROUP BY period_end ORDER BY period_end DESC LIMIT 12
