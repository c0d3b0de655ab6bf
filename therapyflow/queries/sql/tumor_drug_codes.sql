-- Each tumor's drug codes in the current delivery.
SELECT tumor_group, ndc_code, generic_name, brand_name
FROM drug_codes_by_batch JOIN current_batch USING (pt_batch_id)
