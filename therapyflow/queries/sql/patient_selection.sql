-- The first version of the cohort, from the current delivery.
SELECT DISTINCT hvid, tumor_group, source, 1 AS version_key
FROM cohort_evidence JOIN current_batch USING (pt_batch_id)
