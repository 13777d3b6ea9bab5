-- Officer codes without a staff record.
SELECT trim(assigned_to) AS officer_code, COUNT(DISTINCT field_officer_visit_id) AS visits,
       COUNT(DISTINCT customer_id) AS members
FROM visit_member
WHERE assigned_to IS NOT NULL AND trim(assigned_to) <> ''
  AND NOT EXISTS (SELECT 1 FROM staff s WHERE s.userid = trim(visit_member.assigned_to))
GROUP BY 1
