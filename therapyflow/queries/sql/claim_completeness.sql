-- Each service month's claims in every earlier delivery, in the current one, and in both.
WITH claims AS (
    SELECT DISTINCT source, pt_batch_id, date_trunc('month', date_service)::DATE AS month_start,
           claim_id
    FROM stacked_feeds
    WHERE date_service IS NOT NULL AND logical_delete_reason IS NULL
), earlier AS (
    SELECT DISTINCT source, pt_batch_id, try_strptime(pt_batch_id, '%Y%m%d')::DATE AS sent
    FROM claims
    WHERE pt_batch_id < (FROM current_batch) AND regexp_full_match(pt_batch_id, '[0-9]{8}')
), old AS (
    SELECT *, 1 AS was_there FROM claims JOIN earlier USING (source, pt_batch_id)
), new AS (
    SELECT earlier.*, month_start, claim_id, 1 AS is_there
    FROM claims JOIN earlier USING (source)
    WHERE claims.pt_batch_id = (FROM current_batch)
)
SELECT source, pt_batch_id, month_start, datediff('month', month_start, sent)::INT AS lag_months,
       count(was_there) AS claims_then, count(is_there) AS claims_now,
       count(was_there + is_there) AS claims_known,
       claims_known / nullif(claims_now, 0) AS completeness
FROM old FULL JOIN new USING (source, pt_batch_id, sent, month_start, claim_id)
WHERE month_start <= sent
GROUP BY source, pt_batch_id, month_start, sent
