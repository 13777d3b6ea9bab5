-- One register row per normalised business number.
WITH r AS (SELECT *, replace(australian_business_number, ' ', '') AS abn FROM registry)
SELECT abn, abn_registration_date_of_effect AS registration_date, abn_status AS status,
       main_industry_class AS industry_class, main_industry_class_code AS industry_class_code, copies
FROM (SELECT *, row_number() OVER (PARTITION BY abn ORDER BY abn_registration_date_of_effect DESC NULLS LAST,
                                   abn_status IS NULL, abn_status ASC, main_industry_class_code ASC NULLS LAST,
                                   main_industry_class ASC NULLS LAST) AS rn,
             COUNT(*) OVER (PARTITION BY abn) AS copies FROM r) WHERE rn = 1
