-- Text values matching a pattern, per table column.
SELECT 'employer' AS table_name, 'trading_name' AS column_name, trading_name AS value, COUNT(*) AS rows FROM employer WHERE trading_name ILIKE '%officer%' GROUP BY trading_name
UNION ALL
SELECT 'employer' AS table_name, 'wsr_type_code' AS column_name, wsr_type_code AS value, COUNT(*) AS rows FROM employer WHERE wsr_type_code ILIKE '%officer%' GROUP BY wsr_type_code
UNION ALL
SELECT 'employer' AS table_name, 'employer_type_code' AS column_name, employer_type_code AS value, COUNT(*) AS rows FROM employer WHERE employer_type_code ILIKE '%officer%' GROUP BY employer_type_code
UNION ALL
SELECT 'employer' AS table_name, 'employer_status_code' AS column_name, employer_status_code AS value, COUNT(*) AS rows FROM employer WHERE employer_status_code ILIKE '%officer%' GROUP BY employer_status_code
UNION ALL
SELECT 'employer' AS table_name, 'employer_reason_code' AS column_name, employer_reason_code AS value, COUNT(*) AS rows FROM employer WHERE employer_reason_code ILIKE '%officer%' GROUP BY employer_reason_code
UNION ALL
SELECT 'employer' AS table_name, 'owner_perform_tradework' AS column_name, owner_perform_tradework AS value, COUNT(*) AS rows FROM employer WHERE owner_perform_tradework ILIKE '%officer%' GROUP BY owner_perform_tradework
UNION ALL
SELECT 'employer' AS table_name, 'email_address' AS column_name, email_address AS value, COUNT(*) AS rows FROM employer WHERE email_address ILIKE '%officer%' GROUP BY email_address
UNION ALL
SELECT 'employer' AS table_name, 'telephone1_no' AS column_name, telephone1_no AS value, COUNT(*) AS rows FROM employer WHERE telephone1_no ILIKE '%officer%' GROUP BY telephone1_no
UNION ALL
SELECT 'employer' AS table_name, 'mobile_phone_no' AS column_name, mobile_phone_no AS value, COUNT(*) AS rows FROM employer WHERE mobile_phone_no ILIKE '%officer%' GROUP BY mobile_phone_no
UNION ALL
SELECT 'worker' AS table_name, 'first_name' AS column_name, first_name AS value, COUNT(*) AS rows FROM worker WHERE first_name ILIKE '%officer%' GROUP BY first_name
UNION ALL
SELECT 'worker' AS table_name, 'surname' AS column_name, surname AS value, COUNT(*) AS rows FROM worker WHERE surname ILIKE '%officer%' GROUP BY surname
UNION ALL
SELECT 'worker' AS table_name, 'language_code' AS column_name, language_code AS value, COUNT(*) AS rows FROM worker WHERE language_code ILIKE '%officer%' GROUP BY language_code
UNION ALL
SELECT 'worker' AS table_name, 'title_code' AS column_name, title_code AS value, COUNT(*) AS rows FROM worker WHERE title_code ILIKE '%officer%' GROUP BY title_code
UNION ALL
SELECT 'worker' AS table_name, 'gender_code' AS column_name, gender_code AS value, COUNT(*) AS rows FROM worker WHERE gender_code ILIKE '%officer%' GROUP BY gender_code
UNION ALL
SELECT 'worker' AS table_name, 'union_delegate_code' AS column_name, union_delegate_code AS value, COUNT(*) AS rows FROM worker WHERE union_delegate_code ILIKE '%officer%' GROUP BY union_delegate_code
UNION ALL
SELECT 'worker' AS table_name, 'email_address' AS column_name, email_address AS value, COUNT(*) AS rows FROM worker WHERE email_address ILIKE '%officer%' GROUP BY email_address
UNION ALL
SELECT 'worker' AS table_name, 'telephone1_no' AS column_name, telephone1_no AS value, COUNT(*) AS rows FROM worker WHERE telephone1_no ILIKE '%officer%' GROUP BY telephone1_no
UNION ALL
SELECT 'worker' AS table_name, 'telephone2_no' AS column_name, telephone2_no AS value, COUNT(*) AS rows FROM worker WHERE telephone2_no ILIKE '%officer%' GROUP BY telephone2_no
UNION ALL
SELECT 'worker' AS table_name, 'mobile_phone_no' AS column_name, mobile_phone_no AS value, COUNT(*) AS rows FROM worker WHERE mobile_phone_no ILIKE '%officer%' GROUP BY mobile_phone_no
UNION ALL
SELECT 'address' AS table_name, 'street' AS column_name, street AS value, COUNT(*) AS rows FROM address WHERE street ILIKE '%officer%' GROUP BY street
UNION ALL
SELECT 'address' AS table_name, 'street2' AS column_name, street2 AS value, COUNT(*) AS rows FROM address WHERE street2 ILIKE '%officer%' GROUP BY street2
UNION ALL
SELECT 'address' AS table_name, 'suburb' AS column_name, suburb AS value, COUNT(*) AS rows FROM address WHERE suburb ILIKE '%officer%' GROUP BY suburb
UNION ALL
SELECT 'address' AS table_name, 'state' AS column_name, state AS value, COUNT(*) AS rows FROM address WHERE state ILIKE '%officer%' GROUP BY state
UNION ALL
SELECT 'address' AS table_name, 'postcode' AS column_name, postcode AS value, COUNT(*) AS rows FROM address WHERE postcode ILIKE '%officer%' GROUP BY postcode
UNION ALL
SELECT 'address' AS table_name, 'country_code' AS column_name, country_code AS value, COUNT(*) AS rows FROM address WHERE country_code ILIKE '%officer%' GROUP BY country_code
UNION ALL
SELECT 'staff' AS table_name, 'userid' AS column_name, userid AS value, COUNT(*) AS rows FROM staff WHERE userid ILIKE '%officer%' GROUP BY userid
UNION ALL
SELECT 'staff' AS table_name, 'user_name' AS column_name, user_name AS value, COUNT(*) AS rows FROM staff WHERE user_name ILIKE '%officer%' GROUP BY user_name
UNION ALL
SELECT 'staff' AS table_name, 'is_active' AS column_name, is_active AS value, COUNT(*) AS rows FROM staff WHERE is_active ILIKE '%officer%' GROUP BY is_active
UNION ALL
SELECT 'staff' AS table_name, 'job_title' AS column_name, job_title AS value, COUNT(*) AS rows FROM staff WHERE job_title ILIKE '%officer%' GROUP BY job_title
UNION ALL
SELECT 'staff' AS table_name, 'mobile_phone_no' AS column_name, mobile_phone_no AS value, COUNT(*) AS rows FROM staff WHERE mobile_phone_no ILIKE '%officer%' GROUP BY mobile_phone_no
