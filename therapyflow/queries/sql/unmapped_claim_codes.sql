-- Codes of current claims that the current catalogue lacks.
WITH mentions AS (
    SELECT origin, code_system, hvid, pt_batch_id,
           if(code_system = 'NDC', lpad(code, 11, '0'), replace(code, '.', '')) AS code
    FROM (
        SELECT 'claim' AS origin, unnest(['NDC', 'HCPCS', 'ICD10']) AS code_system,
               unnest([ndc_code, procedure_code, diagnosis_code]) AS code, hvid
        FROM current_claims
        UNION ALL BY NAME
        SELECT 'catalog' AS origin, code_system, code, pt_batch_id FROM code_catalog
        UNION ALL BY NAME
        SELECT 'list' AS origin, code_system, code FROM code_ref
    )
    WHERE code IS NOT NULL
)
SELECT code_system, code, count(*) FILTER (origin = 'claim') AS claim_rows,
       count(DISTINCT hvid) AS patients,
       coalesce(min(pt_batch_id) < (FROM current_batch), false) AS in_older_batch,
       bool_or(origin = 'list') AS in_code_ref
FROM mentions
GROUP BY code_system, code
HAVING claim_rows > 0 AND count(*) FILTER (pt_batch_id = (FROM current_batch)) = 0
