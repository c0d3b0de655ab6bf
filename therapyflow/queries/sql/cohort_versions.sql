-- One cohort version per pharmacy delivery that selects anybody.
SELECT dense_rank() OVER (ORDER BY pt_batch_id)::INT AS version_key, *
FROM (
    SELECT DISTINCT pt_batch_id, hvid, tumor_group, source
    FROM cohort_evidence
    WHERE pt_batch_id IN (SELECT pt_batch_id FROM pharmacy_claims)
)
