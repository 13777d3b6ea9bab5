-- Business numbers by side.
WITH e AS (SELECT DISTINCT abn::VARCHAR AS abn FROM employer WHERE abn IS NOT NULL AND abn <> 0),
r AS (SELECT DISTINCT replace(australian_business_number, ' ', '') AS abn FROM registry
      WHERE replace(australian_business_number, ' ', '') <> '')
SELECT COALESCE(e.abn, r.abn) AS abn,
       CASE WHEN e.abn IS NOT NULL AND r.abn IS NOT NULL THEN 'both' WHEN e.abn IS NOT NULL THEN 'employer_only'
            ELSE 'register_only' END AS side
FROM e FULL OUTER JOIN r ON e.abn = r.abn
