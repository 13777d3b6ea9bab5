-- Summary statistics of wages and days per year over distinct lines.
WITH s AS (SELECT DISTINCT * FROM service),
l AS (SELECT (floor(period_end / 100))::INTEGER AS year, 'wages' AS measure, wages::DOUBLE AS v FROM s
      UNION ALL SELECT (floor(period_end / 100))::INTEGER, 'days_worked', days_worked::DOUBLE FROM s)
SELECT year, measure, COUNT(v) AS values, MIN(v) AS min, MAX(v) AS max, AVG(v) AS mean, median(v) AS median,
       stddev_samp(v) AS stddev
FROM l GROUP BY year, measure
