-- Values longer than the target limit.
SELECT 'trading_name' AS field, 255 AS limit, COUNT(trading_name) AS checked, COUNT(*) FILTER (WHERE length(regexp_replace(trading_name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) > 255) AS over,
       MAX(length(regexp_replace(trading_name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')))::INTEGER AS longest FROM employer
UNION ALL
SELECT 'street' AS field, 255 AS limit, COUNT(street) AS checked, COUNT(*) FILTER (WHERE length(regexp_replace(street, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) > 255) AS over,
       MAX(length(regexp_replace(street, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')))::INTEGER AS longest FROM address
UNION ALL
SELECT 'suburb' AS field, 40 AS limit, COUNT(suburb) AS checked, COUNT(*) FILTER (WHERE length(regexp_replace(suburb, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) > 40) AS over,
       MAX(length(regexp_replace(suburb, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')))::INTEGER AS longest FROM address
UNION ALL
SELECT 'postcode' AS field, 20 AS limit, COUNT(postcode) AS checked, COUNT(*) FILTER (WHERE length(regexp_replace(postcode, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) > 20) AS over,
       MAX(length(regexp_replace(postcode, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')))::INTEGER AS longest FROM address
UNION ALL
SELECT 'state' AS field, 80 AS limit, COUNT(state) AS checked, COUNT(*) FILTER (WHERE length(regexp_replace(state, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) > 80) AS over,
       MAX(length(regexp_replace(state, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')))::INTEGER AS longest FROM address
UNION ALL
SELECT 'country_code' AS field, 80 AS limit, COUNT(country_code) AS checked, COUNT(*) FILTER (WHERE length(regexp_replace(country_code, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) > 80) AS over,
       MAX(length(regexp_replace(country_code, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')))::INTEGER AS longest FROM address
UNION ALL
SELECT 'email_address' AS field, 80 AS limit, COUNT(email_address) AS checked, COUNT(*) FILTER (WHERE length(regexp_replace(email_address, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) > 80) AS over,
       MAX(length(regexp_replace(email_address, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')))::INTEGER AS longest FROM employer
