-- First failing rule per return.
SELECT w.wsr_id,
       CASE WHEN w.wsr_id IS NULL THEN 'null_key'
            WHEN w.employer_id IS NULL THEN 'null_employer'
            WHEN e.customer_id IS NULL THEN 'no_parent'
            WHEN w.period_end IS NULL OR w.period_end % 100 < 1 OR w.period_end % 100 > 12 THEN 'bad_period'
            WHEN w.employer_total_wages > 999999999999.99 THEN 'overflow' END AS reason
FROM wsr w LEFT JOIN (SELECT DISTINCT customer_id FROM employer) e ON e.customer_id = w.employer_id
