-- One row per live claim row of any delivery, kind of evidence and tumor that it points to.
WITH live AS (SELECT * FROM stacked_feeds WHERE logical_delete_reason IS NULL)
SELECT pt_batch_id, hvid, date_service, tumor_group, 'RX' AS source
FROM live JOIN (SELECT DISTINCT pt_batch_id, ndc_code, tumor_group FROM drug_codes_by_batch)
    USING (pt_batch_id, ndc_code)
WHERE live.source = 'RX'
UNION ALL
SELECT pt_batch_id, hvid, date_service, tumor_group, 'MX'
FROM live JOIN (SELECT DISTINCT diagnosis_code, tumor_group FROM tumor_diagnosis_codes)
    USING (diagnosis_code)
WHERE live.source = 'MX'
UNION ALL
SELECT pt_batch_id, hvid, date_service, tumor_group, 'PX'
FROM live
JOIN (SELECT DISTINCT pt_batch_id, procedure_code, tumor_group FROM procedure_codes_by_batch)
    USING (pt_batch_id, procedure_code)
WHERE live.source = 'MX'
