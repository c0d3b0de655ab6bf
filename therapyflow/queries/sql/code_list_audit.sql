-- The status and claim volume of every listed code, and the drug codes that the list lacks.
WITH lists AS (
    SELECT code_system, product,
           if(code_system = 'NDC', lpad(code, 11, '0'), replace(code, '.', '')) AS code,
           CASE WHEN code_system = 'ICD10' THEN lower(tumor_group)
                WHEN chemo_non_chemo = 'Chemo' THEN 'chemo'
                WHEN code_system = 'HCPCS' THEN lower(coalesce(product, molecule_name))
                WHEN aromatase_inhibitor = 'Yes' THEN 'ai' ELSE lower(product) END AS meaning
    FROM code_ref
    WHERE code_system IN ('NDC', 'HCPCS', 'ICD10')
), catalogue AS (
    SELECT * REPLACE (if(code_system = 'NDC', lpad(code, 11, '0'), replace(code, '.', '')) AS code)
    FROM code_catalog
    WHERE code IS NOT NULL AND pt_batch_id <= (FROM current_batch)
), listed AS (
    SELECT code_system, code,
           CASE WHEN count(DISTINCT meaning) > 1 THEN 'conflict'
                WHEN max(pt_batch_id) = (FROM current_batch) THEN 'ok'
                WHEN count(pt_batch_id) > 0 THEN 'retired' ELSE 'unknown' END AS status,
           count(DISTINCT meaning)::INT AS meanings
    FROM lists LEFT JOIN catalogue USING (code_system, code)
    WHERE code IS NOT NULL
    GROUP BY code_system, code
), missing AS (
    SELECT DISTINCT code_system, code, 'missing', 0
    FROM catalogue JOIN current_batch USING (pt_batch_id) ANTI JOIN listed USING (code_system, code)
    WHERE code_system = 'NDC' AND EXISTS (
        FROM lists
        WHERE lists.code_system = 'NDC' AND lower(product) IN (lower(level3), lower(level4)))
), used AS (
    SELECT hvid, 1 AS claim_row, unnest(['NDC', 'HCPCS', 'ICD10']) AS code_system,
           unnest([lpad(ndc_code, 11, '0'), replace(procedure_code, '.', ''),
                   replace(diagnosis_code, '.', '')]) AS code
    FROM current_claims
)
SELECT code_system, code, status, meanings, count(claim_row) AS claim_rows,
       count(DISTINCT hvid) AS patients
FROM (FROM listed UNION ALL FROM missing) LEFT JOIN used USING (code_system, code)
GROUP BY ALL
