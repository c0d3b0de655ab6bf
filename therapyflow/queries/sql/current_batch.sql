-- The latest delivery whose pharmacy side has arrived.
SELECT max(pt_batch_id) AS pt_batch_id FROM pharmacy_claims
