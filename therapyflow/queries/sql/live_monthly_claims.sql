-- The streamed claim counts, once all files have arrived.
SELECT pt_batch_id, source, product, date_trunc('month', date_service)::DATE AS month_start,
       count(DISTINCT claim_id) AS claims
FROM named_claims
GROUP BY ALL
