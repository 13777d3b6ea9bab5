-- Late-arriving distinct service lines per employer.
WITH s AS (SELECT DISTINCT * FROM service),
t AS (SELECT s.*, w.employer_id,
             COALESCE(s.created_when > CAST(last_day(strptime(CAST(s.period_end AS VARCHAR) || '01', '%Y%m%d')) + INTERVAL 365 DAY AS TIMESTAMP), false) AS late
      FROM s JOIN wsr w ON w.wsr_id = s.wsr_id)
SELECT employer_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE late) AS late_lines,
       COALESCE(SUM(wages) FILTER (WHERE late), 0) AS late_wages,
       round(COUNT(*) FILTER (WHERE late) * 100.0 / COUNT(*), 2) AS late_pct
FROM t GROUP BY employer_id
