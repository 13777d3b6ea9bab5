-- Returns since 202301 with an invoice by employer and period, by return id, both or neither.
WITH w AS (SELECT wsr_id, employer_id, period_end FROM wsr WHERE period_end >= 202301 AND employer_id <> 23000),
f AS (SELECT w.*, EXISTS (SELECT 1 FROM invoice_line i WHERE i.customer_id = w.employer_id AND i.wsr_period = w.period_end) AS p,
             EXISTS (SELECT 1 FROM invoice_line i WHERE i.wsr_id = w.wsr_id) AS i FROM w),
c AS (SELECT COUNT(*) AS returns, COUNT(*) FILTER (WHERE p) AS by_period, COUNT(*) FILTER (WHERE i) AS by_return,
             COUNT(*) FILTER (WHERE p AND i) AS "both", COUNT(*) FILTER (WHERE NOT p AND NOT i) AS neither FROM f)
SELECT 'returns' AS metric, returns, round(returns * 100.0 / returns, 2) AS pct FROM c
UNION ALL SELECT 'by_period', by_period, round(by_period * 100.0 / returns, 2) FROM c
UNION ALL SELECT 'by_return', by_return, round(by_return * 100.0 / returns, 2) FROM c
UNION ALL SELECT 'both', "both", round("both" * 100.0 / returns, 2) FROM c
UNION ALL SELECT 'neither', neither, round(neither * 100.0 / returns, 2) FROM c
