-- How owners-perform-work is recorded.
SELECT COUNT(*) FILTER (WHERE v = 'Y') AS yes, COUNT(*) FILTER (WHERE v = 'N') AS no,
       COUNT(*) FILTER (WHERE v IN ('y', 'n')) AS lower, COUNT(*) FILTER (WHERE trim(v) = '') AS blank,
       COUNT(*) FILTER (WHERE v IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE v IS NOT NULL AND v NOT IN ('Y', 'N', 'y', 'n') AND trim(v) <> '') AS other
FROM (SELECT owner_perform_tradework AS v FROM employer)
