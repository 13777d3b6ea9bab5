-- Returns and service lines that the family load does not send, with the first reason that applies.
WITH p AS (SELECT w.wsr_id, EXISTS (SELECT 1 FROM employer e WHERE e.customer_id = w.employer_id) AS known
           FROM wsr w WHERE period_end >= 202301 AND employer_id <> 23000),
l AS (SELECT DISTINCT s.* FROM service s JOIN p USING (wsr_id) WHERE s.period_end >= 202301),
c AS (SELECT p.*, (SELECT count(*) FROM l WHERE l.wsr_id = p.wsr_id AND l.worker IS NOT NULL) + 1 > 25 AS big FROM p),
x AS (SELECT 'parent' AS kind, wsr_id::VARCHAR AS external_id, NULL::VARCHAR AS parent_external_id,
             CASE WHEN NOT known THEN 'no_employer' WHEN big THEN 'oversize' END AS reason FROM c
      UNION ALL
      SELECT 'child', l.wsr_id || '_' || l.service_id, l.wsr_id::VARCHAR,
             CASE WHEN NOT known THEN 'no_employer' WHEN worker IS NULL THEN 'no_worker' WHEN big THEN 'oversize' END
      FROM l JOIN c USING (wsr_id))
SELECT kind, external_id, parent_external_id, NULL::BIGINT AS request, NULL::INT AS op_index, true AS rejected, reason
FROM x WHERE reason IS NOT NULL
