-- E-mail values without an at sign.
SELECT 'employer' AS source, customer_id, email_address AS email FROM employer
WHERE email_address IS NOT NULL AND NOT contains(email_address, '@')
UNION ALL SELECT 'worker', customer_id, email_address FROM worker
WHERE email_address IS NOT NULL AND NOT contains(email_address, '@')
