-- The current claims of the cohort, once per tumor of the patient.
SELECT claim_id, hvid, date_service, replace(diagnosis_code, '.', '') AS diagnosis_code,
       diagnosis_priority, procedure_code, ndc_code, dispensed_quantity, days_supply,
       tumor_group, source
FROM current_claims JOIN (SELECT DISTINCT hvid, tumor_group FROM patient_selection) USING (hvid)
