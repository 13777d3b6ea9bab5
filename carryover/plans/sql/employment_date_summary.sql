-- Spell date ranges above the placeholder floor.
WITH c AS (SELECT COUNT(*) FILTER (WHERE effective_to_date IS NULL) AS open_spells,
                  COUNT(*) FILTER (WHERE effective_to_date IS NOT NULL) AS ended FROM employment_period)
SELECT 'effective_from_date' AS column_name,
       MIN(effective_from_date) FILTER (WHERE effective_from_date > TIMESTAMP '1900-01-01') AS earliest,
       MAX(effective_from_date) FILTER (WHERE effective_from_date > TIMESTAMP '1900-01-01') AS latest,
       COUNT(DISTINCT effective_from_date) FILTER (WHERE effective_from_date > TIMESTAMP '1900-01-01') AS distinct_values,
       COUNT(*) FILTER (WHERE effective_from_date IS NULL) AS nulls,
       (SELECT open_spells FROM c) AS open_spells, (SELECT ended FROM c) AS ended
FROM employment_period
UNION ALL
SELECT 'effective_to_date',
       MIN(effective_to_date) FILTER (WHERE effective_to_date > TIMESTAMP '1900-01-01'),
       MAX(effective_to_date) FILTER (WHERE effective_to_date > TIMESTAMP '1900-01-01'),
       COUNT(DISTINCT effective_to_date) FILTER (WHERE effective_to_date > TIMESTAMP '1900-01-01'),
       COUNT(*) FILTER (WHERE effective_to_date IS NULL),
       (SELECT open_spells FROM c), (SELECT ended FROM c)
FROM employment_period
