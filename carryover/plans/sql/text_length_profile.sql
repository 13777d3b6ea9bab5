-- Character lengths of the contact text columns.
SELECT 'worker' AS table_name, 'first_name' AS column_name, COUNT(first_name) AS values, MIN(length(first_name))::INTEGER AS min_len, MAX(length(first_name))::INTEGER AS max_len, AVG(length(first_name))::DOUBLE AS avg_len FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'surname' AS column_name, COUNT(surname) AS values, MIN(length(surname))::INTEGER AS min_len, MAX(length(surname))::INTEGER AS max_len, AVG(length(surname))::DOUBLE AS avg_len FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'language_code' AS column_name, COUNT(language_code) AS values, MIN(length(language_code))::INTEGER AS min_len, MAX(length(language_code))::INTEGER AS max_len, AVG(length(language_code))::DOUBLE AS avg_len FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'title_code' AS column_name, COUNT(title_code) AS values, MIN(length(title_code))::INTEGER AS min_len, MAX(length(title_code))::INTEGER AS max_len, AVG(length(title_code))::DOUBLE AS avg_len FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'gender_code' AS column_name, COUNT(gender_code) AS values, MIN(length(gender_code))::INTEGER AS min_len, MAX(length(gender_code))::INTEGER AS max_len, AVG(length(gender_code))::DOUBLE AS avg_len FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'union_delegate_code' AS column_name, COUNT(union_delegate_code) AS values, MIN(length(union_delegate_code))::INTEGER AS min_len, MAX(length(union_delegate_code))::INTEGER AS max_len, AVG(length(union_delegate_code))::DOUBLE AS avg_len FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'email_address' AS column_name, COUNT(email_address) AS values, MIN(length(email_address))::INTEGER AS min_len, MAX(length(email_address))::INTEGER AS max_len, AVG(length(email_address))::DOUBLE AS avg_len FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'telephone1_no' AS column_name, COUNT(telephone1_no) AS values, MIN(length(telephone1_no))::INTEGER AS min_len, MAX(length(telephone1_no))::INTEGER AS max_len, AVG(length(telephone1_no))::DOUBLE AS avg_len FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'telephone2_no' AS column_name, COUNT(telephone2_no) AS values, MIN(length(telephone2_no))::INTEGER AS min_len, MAX(length(telephone2_no))::INTEGER AS max_len, AVG(length(telephone2_no))::DOUBLE AS avg_len FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'mobile_phone_no' AS column_name, COUNT(mobile_phone_no) AS values, MIN(length(mobile_phone_no))::INTEGER AS min_len, MAX(length(mobile_phone_no))::INTEGER AS max_len, AVG(length(mobile_phone_no))::DOUBLE AS avg_len FROM worker
UNION ALL
SELECT 'address' AS table_name, 'street' AS column_name, COUNT(street) AS values, MIN(length(street))::INTEGER AS min_len, MAX(length(street))::INTEGER AS max_len, AVG(length(street))::DOUBLE AS avg_len FROM address
UNION ALL
SELECT 'address' AS table_name, 'street2' AS column_name, COUNT(street2) AS values, MIN(length(street2))::INTEGER AS min_len, MAX(length(street2))::INTEGER AS max_len, AVG(length(street2))::DOUBLE AS avg_len FROM address
UNION ALL
SELECT 'address' AS table_name, 'suburb' AS column_name, COUNT(suburb) AS values, MIN(length(suburb))::INTEGER AS min_len, MAX(length(suburb))::INTEGER AS max_len, AVG(length(suburb))::DOUBLE AS avg_len FROM address
UNION ALL
SELECT 'address' AS table_name, 'state' AS column_name, COUNT(state) AS values, MIN(length(state))::INTEGER AS min_len, MAX(length(state))::INTEGER AS max_len, AVG(length(state))::DOUBLE AS avg_len FROM address
UNION ALL
SELECT 'address' AS table_name, 'postcode' AS column_name, COUNT(postcode) AS values, MIN(length(postcode))::INTEGER AS min_len, MAX(length(postcode))::INTEGER AS max_len, AVG(length(postcode))::DOUBLE AS avg_len FROM address
UNION ALL
SELECT 'address' AS table_name, 'country_code' AS column_name, COUNT(country_code) AS values, MIN(length(country_code))::INTEGER AS min_len, MAX(length(country_code))::INTEGER AS max_len, AVG(length(country_code))::DOUBLE AS avg_len FROM address
