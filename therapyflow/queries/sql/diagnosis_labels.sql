-- Cohort claims with the tumors and descriptions of their diagnosis.
WITH tumors AS (
    SELECT DISTINCT replace(code, '.', '') AS diagnosis_code, lower(tumor_group) AS diagnosis_tumor
    FROM code_ref
    WHERE code_system = 'ICD10' AND tumor_group IS NOT NULL
), wordings AS (
    SELECT replace(code, '.', '') AS diagnosis_code,
           min(lower(short_description)) AS short_description,
           min(lower(long_description)) AS long_description
    FROM code_catalog JOIN current_batch USING (pt_batch_id)
    WHERE code_system = 'ICD10'
    GROUP BY 1
)
SELECT tumor_group, hvid, claim_id, source, date_service, diagnosis_code, diagnosis_priority,
       diagnosis_tumor, short_description, long_description
FROM claims_selection
LEFT JOIN tumors USING (diagnosis_code)
LEFT JOIN wordings USING (diagnosis_code)
