-- Lines, wages and back-dated lines per calendar month of arrival, over distinct lines.
WITH s AS (SELECT DISTINCT * FROM service),
m AS (SELECT date_trunc('month', created_when)::TIMESTAMP AS month_start, wages,
             (year(created_when) * 12 + month(created_when) - 1 - 12) AS idx, period_end FROM s)
SELECT month_start, COUNT(*) AS lines, SUM(wages) AS wages,
       COUNT(*) FILTER (WHERE period_end < (floor(idx / 12) * 100 + idx % 12 + 1)) AS back_dated
FROM m GROUP BY month_start
