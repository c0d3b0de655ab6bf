-- The live rows of the current delivery.
SELECT claim_id, hvid, date_service, diagnosis_code, diagnosis_priority, procedure_code, ndc_code,
       dispensed_quantity, days_supply, source, pt_batch_id
FROM stacked_feeds JOIN current_batch USING (pt_batch_id)
WHERE logical_delete_reason IS NULL
