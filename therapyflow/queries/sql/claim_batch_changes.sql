-- Claims whose rows differ between the last two deliveries.
WITH previous AS (
    SELECT max(pt_batch_id) AS pt_batch_id
    FROM pharmacy_claims
    WHERE pt_batch_id < (FROM current_batch)
), contents AS (
    SELECT source, claim_id, pt_batch_id, bool_or(logical_delete_reason IS NULL) AS is_live,
           min(strftime(date_service, '%Y%m%d')) AS earliest,
           list_sort(list(DISTINCT to_json([
               hvid, date_service::VARCHAR, diagnosis_code, diagnosis_priority, procedure_code,
               ndc_code, dispensed_quantity, days_supply, logical_delete_reason, part_mth_alt
           ])::VARCHAR)) AS content
    FROM stacked_feeds
    GROUP BY 1, 2, 3
)
SELECT source, claim_id,
       CASE WHEN n.content IS NULL THEN 'withdrawn'
            WHEN o.content IS NULL AND n.earliest < (FROM previous) THEN 'late'
            WHEN o.content IS NULL THEN 'new'
            WHEN o.is_live AND NOT n.is_live THEN 'deleted' ELSE 'changed' END AS change,
       coalesce(len(o.content), 0) AS old_rows, coalesce(len(n.content), 0) AS new_rows
FROM (FROM contents JOIN previous USING (pt_batch_id)) o
FULL JOIN (FROM contents JOIN current_batch USING (pt_batch_id)) n USING (source, claim_id)
WHERE o.content IS DISTINCT FROM n.content
