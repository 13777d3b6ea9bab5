-- Identities and crosswalk rows for every officer code.
WITH c AS (SELECT DISTINCT trim(assigned_to) AS code FROM visit_member WHERE assigned_to IS NOT NULL AND trim(assigned_to) <> ''),
j AS (SELECT c.code, s.userid IS NOT NULL AS found, trim(s.user_name) AS n, s.is_active = 'Y' AS act
      FROM c LEFT JOIN staff s ON s.userid = c.code),
u AS (SELECT *, replace(replace(lower(n), ' - o', ''), ' ', '.') AS base FROM j),
k AS (SELECT *, CASE WHEN found THEN row_number() OVER (PARTITION BY found, base ORDER BY code) END AS k FROM u)
SELECT code,
       CASE WHEN found THEN base || CASE WHEN k > 1 THEN k::VARCHAR ELSE '' END || '@users.example' END AS username,
       CASE WHEN found THEN split_part(n, ' ', 1) END AS first_name,
       CASE WHEN found THEN CASE WHEN contains(n, ' ') THEN substr(n, strpos(n, ' ') + 1) ELSE 'Officer' END END AS last_name,
       CASE WHEN found THEN substr(code, 1, 8) END AS alias,
       COALESCE(act, false) AS is_active,
       CASE WHEN found THEN 'Created' ELSE 'Not Found' END AS status
FROM k
