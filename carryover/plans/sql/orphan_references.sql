-- Dangling foreign keys per link.
SELECT 'wsr.employer_id' AS link, COUNT(DISTINCT employer_id) AS orphan_keys, COUNT(*) AS orphan_rows FROM wsr x
WHERE employer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employer y WHERE y.customer_id = x.employer_id)
UNION ALL
SELECT 'service.wsr_id' AS link, COUNT(DISTINCT wsr_id) AS orphan_keys, COUNT(*) AS orphan_rows FROM service x
WHERE wsr_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wsr y WHERE y.wsr_id = x.wsr_id)
UNION ALL
SELECT 'service.worker' AS link, COUNT(DISTINCT worker) AS orphan_keys, COUNT(*) AS orphan_rows FROM service x
WHERE worker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM worker y WHERE y.customer_id = x.worker)
UNION ALL
SELECT 'employment_period.worker_id' AS link, COUNT(DISTINCT worker_id) AS orphan_keys, COUNT(*) AS orphan_rows FROM employment_period x
WHERE worker_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM worker y WHERE y.customer_id = x.worker_id)
UNION ALL
SELECT 'employment_period.employer_id' AS link, COUNT(DISTINCT employer_id) AS orphan_keys, COUNT(*) AS orphan_rows FROM employment_period x
WHERE employer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employer y WHERE y.customer_id = x.employer_id)
UNION ALL
SELECT 'worker.postal_address_id' AS link, COUNT(DISTINCT postal_address_id) AS orphan_keys, COUNT(*) AS orphan_rows FROM worker x
WHERE postal_address_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM address y WHERE y.address_id = x.postal_address_id)
UNION ALL
SELECT 'employer.postal_address_id' AS link, COUNT(DISTINCT postal_address_id) AS orphan_keys, COUNT(*) AS orphan_rows FROM employer x
WHERE postal_address_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM address y WHERE y.address_id = x.postal_address_id)
UNION ALL
SELECT 'invoice_line.wsr_id' AS link, COUNT(DISTINCT wsr_id) AS orphan_keys, COUNT(*) AS orphan_rows FROM invoice_line x
WHERE wsr_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wsr y WHERE y.wsr_id = x.wsr_id)
