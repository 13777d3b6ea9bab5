-- External ids on more than one row after the register join.
SELECT e.customer_id::VARCHAR AS external_id, COUNT(*) AS rows
FROM employer e LEFT JOIN registry r ON replace(r.australian_business_number, ' ', '') = e.abn::VARCHAR
GROUP BY 1 HAVING COUNT(*) > 1
