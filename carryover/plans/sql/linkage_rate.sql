-- Share of contacts linked to an account and the five largest accounts.
WITH active AS (SELECT DISTINCT worker FROM service WHERE period_end >= 202301 AND worker IS NOT NULL),
act_emp AS (SELECT DISTINCT e.customer_id FROM employer e JOIN employment_period ep ON ep.employer_id = e.customer_id
            JOIN active a ON a.worker = ep.worker_id WHERE e.customer_id <> 23000),
link AS (SELECT worker_id, employer_id FROM (
           SELECT ep.*, row_number() OVER (PARTITION BY worker_id ORDER BY effective_from_date DESC NULLS LAST,
                                           employment_period_id ASC) AS r
           FROM employment_period ep JOIN act_emp x ON x.customer_id = ep.employer_id
           WHERE ep.effective_to_date IS NULL) WHERE r = 1),
c AS (SELECT w.customer_id::VARCHAR AS external_id, link.employer_id::VARCHAR AS account_external_id
      FROM worker w LEFT JOIN link ON link.worker_id = w.customer_id),
r AS (SELECT COUNT(*) AS contacts, COUNT(account_external_id) AS linked FROM c),
top AS (SELECT account_external_id, COUNT(*) AS contacts FROM c WHERE account_external_id IS NOT NULL
        GROUP BY 1 ORDER BY contacts DESC, account_external_id ASC LIMIT 5)
SELECT 'rate' AS kind, NULL::INTEGER AS rank, NULL::VARCHAR AS account_external_id, NULL::VARCHAR AS name, contacts, linked,
       round(linked * 100.0 / contacts, 2) AS pct,
       CASE WHEN round(linked * 100.0 / contacts, 2) >= 95 THEN 'PASS' WHEN round(linked * 100.0 / contacts, 2) >= 80 THEN 'WARN' ELSE 'FAIL' END AS grade
FROM r
UNION ALL
SELECT 'top', (row_number() OVER (ORDER BY t.contacts DESC, t.account_external_id ASC))::INTEGER, t.account_external_id,
       NULLIF(regexp_replace(e.trading_name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ''), t.contacts, NULL, NULL, NULL
FROM top t LEFT JOIN employer e ON e.customer_id::VARCHAR = t.account_external_id
