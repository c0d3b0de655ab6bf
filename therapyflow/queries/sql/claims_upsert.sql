-- The live rows of each claim in the last delivery that holds it.
SELECT DISTINCT source, claim_id, hvid, date_service, diagnosis_code, diagnosis_priority,
       procedure_code, ndc_code, dispensed_quantity, days_supply, pt_batch_id
FROM stacked_feeds
QUALIFY pt_batch_id = max(pt_batch_id) OVER (PARTITION BY source, claim_id)
    AND logical_delete_reason IS NULL
