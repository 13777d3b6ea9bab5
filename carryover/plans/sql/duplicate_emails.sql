-- Workers sharing a normalised e-mail.
WITH e AS (SELECT customer_id, lower(regexp_replace(email_address, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS email FROM worker),
s AS (SELECT email, COUNT(*) AS shared FROM e WHERE email IS NOT NULL AND email <> '' GROUP BY email HAVING COUNT(*) >= 2)
SELECT e.customer_id, e.email, s.shared FROM e JOIN s USING (email)
