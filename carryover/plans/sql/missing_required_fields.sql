-- Workers missing a required field.
WITH m AS (
  SELECT customer_id,
         COALESCE(regexp_replace(first_name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') = '' AS m1, COALESCE(regexp_replace(surname, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') = '' AS m2,
         date_of_birth IS NULL AS m3, COALESCE(regexp_replace(email_address, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') = '' AS m4
  FROM worker)
SELECT customer_id,
       CASE WHEN m1 THEN 'first_name' WHEN m2 THEN 'surname' WHEN m3 THEN 'date_of_birth' ELSE 'email_address' END AS first_missing,
       (m1::INTEGER + m2::INTEGER + m3::INTEGER + m4::INTEGER) AS missing
FROM m WHERE m1 OR m2 OR m3 OR m4
