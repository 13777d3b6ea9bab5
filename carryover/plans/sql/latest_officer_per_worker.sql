-- Latest assigned officer per worker.
SELECT customer_id, regexp_replace(assigned_to, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS officer_code, field_officer_visit_id, created_when FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_when DESC NULLS FIRST,
                               field_officer_visit_id DESC, assigned_to DESC) AS r
  FROM visit_member WHERE assigned_to IS NOT NULL) WHERE r = 1
