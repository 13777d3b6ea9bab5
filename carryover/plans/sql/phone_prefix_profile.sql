-- Mobile and landline prefixes per phone column.
SELECT 'worker' AS table_name, 'telephone1_no' AS column_name, COUNT(*) FILTER (WHERE COALESCE(trim(telephone1_no) <> '', false)) AS values,
       COUNT(*) FILTER (WHERE COALESCE(trim(telephone1_no) <> '', false) AND starts_with(replace(telephone1_no, ' ', ''), '04')) AS mobile, COUNT(*) FILTER (WHERE COALESCE(trim(telephone1_no) <> '', false) AND (starts_with(replace(telephone1_no, ' ', ''), '02') OR starts_with(replace(telephone1_no, ' ', ''), '03') OR starts_with(replace(telephone1_no, ' ', ''), '07') OR starts_with(replace(telephone1_no, ' ', ''), '08'))) AS landline,
       COUNT(*) FILTER (WHERE COALESCE(trim(telephone1_no) <> '', false) AND NOT starts_with(replace(telephone1_no, ' ', ''), '04') AND NOT (starts_with(replace(telephone1_no, ' ', ''), '02') OR starts_with(replace(telephone1_no, ' ', ''), '03') OR starts_with(replace(telephone1_no, ' ', ''), '07') OR starts_with(replace(telephone1_no, ' ', ''), '08'))) AS other,
       round(COUNT(*) FILTER (WHERE COALESCE(trim(telephone1_no) <> '', false) AND starts_with(replace(telephone1_no, ' ', ''), '04')) * 100.0 / NULLIF(COUNT(*) FILTER (WHERE COALESCE(trim(telephone1_no) <> '', false)), 0), 2) AS mobile_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'telephone2_no' AS column_name, COUNT(*) FILTER (WHERE COALESCE(trim(telephone2_no) <> '', false)) AS values,
       COUNT(*) FILTER (WHERE COALESCE(trim(telephone2_no) <> '', false) AND starts_with(replace(telephone2_no, ' ', ''), '04')) AS mobile, COUNT(*) FILTER (WHERE COALESCE(trim(telephone2_no) <> '', false) AND (starts_with(replace(telephone2_no, ' ', ''), '02') OR starts_with(replace(telephone2_no, ' ', ''), '03') OR starts_with(replace(telephone2_no, ' ', ''), '07') OR starts_with(replace(telephone2_no, ' ', ''), '08'))) AS landline,
       COUNT(*) FILTER (WHERE COALESCE(trim(telephone2_no) <> '', false) AND NOT starts_with(replace(telephone2_no, ' ', ''), '04') AND NOT (starts_with(replace(telephone2_no, ' ', ''), '02') OR starts_with(replace(telephone2_no, ' ', ''), '03') OR starts_with(replace(telephone2_no, ' ', ''), '07') OR starts_with(replace(telephone2_no, ' ', ''), '08'))) AS other,
       round(COUNT(*) FILTER (WHERE COALESCE(trim(telephone2_no) <> '', false) AND starts_with(replace(telephone2_no, ' ', ''), '04')) * 100.0 / NULLIF(COUNT(*) FILTER (WHERE COALESCE(trim(telephone2_no) <> '', false)), 0), 2) AS mobile_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'mobile_phone_no' AS column_name, COUNT(*) FILTER (WHERE COALESCE(trim(mobile_phone_no) <> '', false)) AS values,
       COUNT(*) FILTER (WHERE COALESCE(trim(mobile_phone_no) <> '', false) AND starts_with(replace(mobile_phone_no, ' ', ''), '04')) AS mobile, COUNT(*) FILTER (WHERE COALESCE(trim(mobile_phone_no) <> '', false) AND (starts_with(replace(mobile_phone_no, ' ', ''), '02') OR starts_with(replace(mobile_phone_no, ' ', ''), '03') OR starts_with(replace(mobile_phone_no, ' ', ''), '07') OR starts_with(replace(mobile_phone_no, ' ', ''), '08'))) AS landline,
       COUNT(*) FILTER (WHERE COALESCE(trim(mobile_phone_no) <> '', false) AND NOT starts_with(replace(mobile_phone_no, ' ', ''), '04') AND NOT (starts_with(replace(mobile_phone_no, ' ', ''), '02') OR starts_with(replace(mobile_phone_no, ' ', ''), '03') OR starts_with(replace(mobile_phone_no, ' ', ''), '07') OR starts_with(replace(mobile_phone_no, ' ', ''), '08'))) AS other,
       round(COUNT(*) FILTER (WHERE COALESCE(trim(mobile_phone_no) <> '', false) AND starts_with(replace(mobile_phone_no, ' ', ''), '04')) * 100.0 / NULLIF(COUNT(*) FILTER (WHERE COALESCE(trim(mobile_phone_no) <> '', false)), 0), 2) AS mobile_pct FROM worker
UNION ALL
SELECT 'employer' AS table_name, 'telephone1_no' AS column_name, COUNT(*) FILTER (WHERE COALESCE(trim(telephone1_no) <> '', false)) AS values,
       COUNT(*) FILTER (WHERE COALESCE(trim(telephone1_no) <> '', false) AND starts_with(replace(telephone1_no, ' ', ''), '04')) AS mobile, COUNT(*) FILTER (WHERE COALESCE(trim(telephone1_no) <> '', false) AND (starts_with(replace(telephone1_no, ' ', ''), '02') OR starts_with(replace(telephone1_no, ' ', ''), '03') OR starts_with(replace(telephone1_no, ' ', ''), '07') OR starts_with(replace(telephone1_no, ' ', ''), '08'))) AS landline,
       COUNT(*) FILTER (WHERE COALESCE(trim(telephone1_no) <> '', false) AND NOT starts_with(replace(telephone1_no, ' ', ''), '04') AND NOT (starts_with(replace(telephone1_no, ' ', ''), '02') OR starts_with(replace(telephone1_no, ' ', ''), '03') OR starts_with(replace(telephone1_no, ' ', ''), '07') OR starts_with(replace(telephone1_no, ' ', ''), '08'))) AS other,
       round(COUNT(*) FILTER (WHERE COALESCE(trim(telephone1_no) <> '', false) AND starts_with(replace(telephone1_no, ' ', ''), '04')) * 100.0 / NULLIF(COUNT(*) FILTER (WHERE COALESCE(trim(telephone1_no) <> '', false)), 0), 2) AS mobile_pct FROM employer
UNION ALL
SELECT 'employer' AS table_name, 'mobile_phone_no' AS column_name, COUNT(*) FILTER (WHERE COALESCE(trim(mobile_phone_no) <> '', false)) AS values,
       COUNT(*) FILTER (WHERE COALESCE(trim(mobile_phone_no) <> '', false) AND starts_with(replace(mobile_phone_no, ' ', ''), '04')) AS mobile, COUNT(*) FILTER (WHERE COALESCE(trim(mobile_phone_no) <> '', false) AND (starts_with(replace(mobile_phone_no, ' ', ''), '02') OR starts_with(replace(mobile_phone_no, ' ', ''), '03') OR starts_with(replace(mobile_phone_no, ' ', ''), '07') OR starts_with(replace(mobile_phone_no, ' ', ''), '08'))) AS landline,
       COUNT(*) FILTER (WHERE COALESCE(trim(mobile_phone_no) <> '', false) AND NOT starts_with(replace(mobile_phone_no, ' ', ''), '04') AND NOT (starts_with(replace(mobile_phone_no, ' ', ''), '02') OR starts_with(replace(mobile_phone_no, ' ', ''), '03') OR starts_with(replace(mobile_phone_no, ' ', ''), '07') OR starts_with(replace(mobile_phone_no, ' ', ''), '08'))) AS other,
       round(COUNT(*) FILTER (WHERE COALESCE(trim(mobile_phone_no) <> '', false) AND starts_with(replace(mobile_phone_no, ' ', ''), '04')) * 100.0 / NULLIF(COUNT(*) FILTER (WHERE COALESCE(trim(mobile_phone_no) <> '', false)), 0), 2) AS mobile_pct FROM employer
