-- A profile of every delivery of each feed.
SELECT source, pt_batch_id, count(*) AS row_count, count(DISTINCT claim_id) AS claims,
       count(DISTINCT hvid) AS patients, count(logical_delete_reason) AS deleted_rows,
       count(*) - count(hvid) AS no_patient_rows, count(*) - count(date_service) AS no_date_rows,
       count(*) - count(DISTINCT f) AS repeated_rows,
       min(date_service) AS first_date, max(date_service) AS last_date,
       pt_batch_id IS NOT DISTINCT FROM (FROM current_batch) AS is_current
FROM stacked_feeds f
GROUP BY source, pt_batch_id
