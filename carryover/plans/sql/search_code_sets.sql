-- Code sets found by text or by value.
SELECT code_set_id, MIN(code_set_name) AS code_set_name,
       COALESCE(bool_or(contains(lower(code_set_name), 'status') OR contains(lower(description), 'status')), false) AS by_text,
       COALESCE(bool_or(value IN ('A', 'C', '1')), false) AS by_value, COUNT(*) AS entries
FROM code GROUP BY code_set_id
HAVING COALESCE(bool_or(contains(lower(code_set_name), 'status') OR contains(lower(description), 'status')), false)
    OR COALESCE(bool_or(value IN ('A', 'C', '1')), false)
