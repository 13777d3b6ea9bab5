-- Officer codes matched to staff names by their first six characters.
WITH c AS (SELECT DISTINCT trim(assigned_to) AS code FROM visit_member WHERE assigned_to IS NOT NULL AND trim(assigned_to) <> ''),
s AS (SELECT userid, replace(trim(user_name), ' - O', '') AS n FROM staff),
p AS (SELECT userid, CASE WHEN contains(n, ' ') THEN split_part(n, ' ', 1) END AS first_name,
             CASE WHEN contains(n, ' ') THEN substr(n, strpos(n, ' ') + 1) ELSE n END AS last_name FROM s)
SELECT DISTINCT c.code AS officer_code, p.userid FROM c JOIN p
  ON contains(upper(p.first_name), upper(substr(c.code, 1, 6))) OR contains(upper(p.last_name), upper(substr(c.code, 1, 6)))
