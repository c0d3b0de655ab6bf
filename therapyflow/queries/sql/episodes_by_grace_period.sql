-- Periods of continuous cover under each of five grace periods.
WITH covers AS (
    SELECT tumor, hvid, product, date_service, unnest([0, 15, 30, 60, 90]) AS grace, days_supply
    FROM product_claims
), reached AS (
    SELECT *, max(date_service + days_supply + grace) OVER (
        PARTITION BY hvid, product, grace ORDER BY date_service
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS reach
    FROM covers
), assigned AS (
    SELECT *, max(date_service) FILTER (reach IS NULL OR reach < date_service) OVER (
        PARTITION BY hvid, product, grace ORDER BY date_service
    ) AS episode_start
    FROM reached
)
SELECT grace AS grace_period, tumor, hvid, product, episode_start,
       max(date_service + days_supply + grace) AS episode_end,
       (episode_end - episode_start + 1)::INT AS episode_days, count(*) AS claim_rows
FROM assigned
GROUP BY grace, tumor, hvid, product, episode_start
