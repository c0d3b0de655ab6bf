-- The streamed cohort, once all files have arrived.
SELECT hvid, tumor_group, source, count(*) AS evidence_rows, min(date_service) AS first_date,
       max(date_service) AS last_date
FROM cohort_evidence JOIN current_batch USING (pt_batch_id)
WHERE hvid IS NOT NULL
GROUP BY ALL
