-- Each tumor's procedure codes in the current delivery.
SELECT tumor_group, procedure_code, short_description, long_description
FROM procedure_codes_by_batch JOIN current_batch USING (pt_batch_id)
