-- Address rows per data-quality check.
SELECT 'postcode_4_digits' AS check, COUNT(*) FILTER (WHERE COALESCE(regexp_full_match(regexp_replace(postcode, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[0-9]{4}'), false)) AS rows, round(COUNT(*) FILTER (WHERE COALESCE(regexp_full_match(regexp_replace(postcode, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[0-9]{4}'), false)) * 100.0 / COUNT(*), 2) AS pct FROM address
UNION ALL
SELECT 'postcode_other' AS check, COUNT(*) FILTER (WHERE postcode IS NOT NULL AND NOT COALESCE(regexp_full_match(regexp_replace(postcode, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[0-9]{4}'), false)) AS rows, round(COUNT(*) FILTER (WHERE postcode IS NOT NULL AND NOT COALESCE(regexp_full_match(regexp_replace(postcode, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[0-9]{4}'), false)) * 100.0 / COUNT(*), 2) AS pct FROM address
UNION ALL
SELECT 'postcode_missing' AS check, COUNT(*) FILTER (WHERE postcode IS NULL) AS rows, round(COUNT(*) FILTER (WHERE postcode IS NULL) * 100.0 / COUNT(*), 2) AS pct FROM address
UNION ALL
SELECT 'postcode_padded' AS check, COUNT(*) FILTER (WHERE COALESCE(postcode <> regexp_replace(postcode, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), false)) AS rows, round(COUNT(*) FILTER (WHERE COALESCE(postcode <> regexp_replace(postcode, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), false)) * 100.0 / COUNT(*), 2) AS pct FROM address
UNION ALL
SELECT 'state_standard' AS check, COUNT(*) FILTER (WHERE COALESCE(upper(regexp_replace(state, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) IN ('NSW', 'VIC', 'QLD', 'SA', 'WA', 'TAS', 'NT', 'ACT'), false)) AS rows, round(COUNT(*) FILTER (WHERE COALESCE(upper(regexp_replace(state, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) IN ('NSW', 'VIC', 'QLD', 'SA', 'WA', 'TAS', 'NT', 'ACT'), false)) * 100.0 / COUNT(*), 2) AS pct FROM address
UNION ALL
SELECT 'state_needs_cleaning' AS check, COUNT(*) FILTER (WHERE COALESCE(upper(regexp_replace(state, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) IN ('NSW', 'VIC', 'QLD', 'SA', 'WA', 'TAS', 'NT', 'ACT') AND state <> upper(regexp_replace(state, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), false)) AS rows, round(COUNT(*) FILTER (WHERE COALESCE(upper(regexp_replace(state, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) IN ('NSW', 'VIC', 'QLD', 'SA', 'WA', 'TAS', 'NT', 'ACT') AND state <> upper(regexp_replace(state, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), false)) * 100.0 / COUNT(*), 2) AS pct FROM address
UNION ALL
SELECT 'state_unknown' AS check, COUNT(*) FILTER (WHERE NOT COALESCE(upper(regexp_replace(state, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) IN ('NSW', 'VIC', 'QLD', 'SA', 'WA', 'TAS', 'NT', 'ACT'), false)) AS rows, round(COUNT(*) FILTER (WHERE NOT COALESCE(upper(regexp_replace(state, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) IN ('NSW', 'VIC', 'QLD', 'SA', 'WA', 'TAS', 'NT', 'ACT'), false)) * 100.0 / COUNT(*), 2) AS pct FROM address
UNION ALL
SELECT 'country_australia' AS check, COUNT(*) FILTER (WHERE COALESCE(upper(regexp_replace(country_code, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) IN ('AU', 'AUS'), false)) AS rows, round(COUNT(*) FILTER (WHERE COALESCE(upper(regexp_replace(country_code, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) IN ('AU', 'AUS'), false)) * 100.0 / COUNT(*), 2) AS pct FROM address
UNION ALL
SELECT 'street_missing' AS check, COUNT(*) FILTER (WHERE COALESCE(regexp_replace(street, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') = '') AS rows, round(COUNT(*) FILTER (WHERE COALESCE(regexp_replace(street, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') = '') * 100.0 / COUNT(*), 2) AS pct FROM address
