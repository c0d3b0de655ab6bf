-- The product claims of indicated patients, with their cover.
SELECT tumor, hvid, claim_id, source, date_service, product, days_supply, 30 AS grace_period,
       date_service + days_supply + 30 AS svc_end
FROM named_claims
JOIN current_batch USING (pt_batch_id)
JOIN patient_indication USING (hvid)
