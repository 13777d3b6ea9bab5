-- Months between an employer's first and last return that none of its returns covers, as runs.
WITH r AS (SELECT employer_id, (period_start // 100) * 12 + period_start % 100 - 1 AS s,
                  (period_end // 100) * 12 + period_end % 100 - 1 AS e
           FROM wsr WHERE employer_id <> 23000 AND period_start % 100 BETWEEN 1 AND 12
             AND period_end % 100 BETWEEN 1 AND 12 AND period_start <= period_end),
covered AS (SELECT DISTINCT employer_id, unnest(generate_series(s, e)) AS m FROM r),
span AS (SELECT employer_id, unnest(generate_series(min(s), max(e))) AS m FROM r GROUP BY employer_id),
free AS (SELECT * FROM span EXCEPT SELECT * FROM covered),
runs AS (SELECT employer_id, m, m - row_number() OVER (PARTITION BY employer_id ORDER BY m) AS run FROM free)
SELECT employer_id, ((min(m) // 12) * 100 + min(m) % 12 + 1)::INT AS gap_start,
       ((max(m) // 12) * 100 + max(m) % 12 + 1)::INT AS gap_end, count(*)::INT AS months
FROM runs GROUP BY employer_id, run
