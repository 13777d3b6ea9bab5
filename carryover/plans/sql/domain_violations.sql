-- Values outside fixed allowed sets.
SELECT 'owner_perform_tradework' AS column_name, owner_perform_tradework AS value, COUNT(*) AS rows FROM employer
WHERE owner_perform_tradework IS NOT NULL AND owner_perform_tradework NOT IN ('Y', 'N', 'y', 'n') GROUP BY 2
UNION ALL SELECT 'wsr_type_code', wsr_type_code, COUNT(*) FROM employer
WHERE wsr_type_code IS NOT NULL AND wsr_type_code NOT IN ('M', 'Q', 'A') GROUP BY 2
UNION ALL SELECT 'event_type_code', event_type_code, COUNT(*) FROM wsr
WHERE event_type_code IS NOT NULL AND event_type_code NOT IN ('NEW', 'AMD', 'LATE', 'EST') GROUP BY 2
UNION ALL SELECT 'status_code', status_code, COUNT(*) FROM invoice_line
WHERE status_code IS NOT NULL AND status_code NOT IN ('PAID', 'OPEN', 'CANC', 'PART') GROUP BY 2
