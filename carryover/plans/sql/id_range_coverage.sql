-- Coverage per 10,000-wide range of worker ids; ranges without hits dropped.
WITH o AS (SELECT DISTINCT worker_id FROM employment_period WHERE effective_to_date IS NULL),
r AS (
  SELECT (floor(w.customer_id / 10000) * 10000)::BIGINT AS range_start, COUNT(*) AS workers,
         COUNT(*) FILTER (WHERE COALESCE(regexp_replace(w.email_address, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') <> '') AS with_email,
         COUNT(*) FILTER (WHERE COALESCE(regexp_replace(w.mobile_phone_no, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') <> '') AS with_mobile,
         COUNT(*) FILTER (WHERE o.worker_id IS NOT NULL) AS with_open_spell
  FROM worker w LEFT JOIN o ON o.worker_id = w.customer_id GROUP BY 1)
SELECT * FROM r WHERE with_email > 0 OR with_mobile > 0 OR with_open_spell > 0
