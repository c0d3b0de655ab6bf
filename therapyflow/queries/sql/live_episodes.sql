-- The streamed episodes, once all files have arrived.
WITH fills AS (
    SELECT hvid, product, date_service, date_service + days_supply + 30 AS svc_end,
           max(date_service + days_supply + 30) OVER (
               PARTITION BY hvid, product ORDER BY date_service
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
           ) AS reach
    FROM named_claims JOIN current_batch USING (pt_batch_id)
    WHERE source = 'RX' AND hvid IS NOT NULL
), assigned AS (
    SELECT *, max(date_service) FILTER (reach IS NULL OR reach < date_service) OVER (
        PARTITION BY hvid, product ORDER BY date_service
    ) AS episode_start
    FROM fills
)
SELECT hvid, product, episode_start, max(svc_end) AS episode_end, count(*) AS claim_rows
FROM assigned
GROUP BY ALL
