-- Presence and equality of two column pairs of workers.
WITH p AS (
  SELECT 'telephone1_no/mobile_phone_no' AS pair,
         COALESCE(trim(telephone1_no) <> '', false) AS a, COALESCE(trim(mobile_phone_no) <> '', false) AS b,
         telephone1_no = mobile_phone_no AS eq FROM worker
  UNION ALL
  SELECT 'address_id/postal_address_id', address_id IS NOT NULL, postal_address_id IS NOT NULL,
         address_id = postal_address_id FROM worker)
SELECT pair, COUNT(*) FILTER (WHERE a AND b) AS both, COUNT(*) FILTER (WHERE a AND NOT b) AS only_first,
       COUNT(*) FILTER (WHERE NOT a AND b) AS only_second, COUNT(*) FILTER (WHERE NOT a AND NOT b) AS neither,
       COUNT(*) FILTER (WHERE a AND b AND eq) AS same, COUNT(*) FILTER (WHERE a AND b AND NOT eq) AS different
FROM p GROUP BY pair
