-- Episodes found claim by claim, each claim being compared with the one before it.
WITH ordered AS (
    SELECT *, row_number() OVER in_order AS position,
           coalesce(lag(svc_end) OVER in_order < date_service, true) AS opens
    FROM product_claims
    WINDOW in_order AS (PARTITION BY hvid, product ORDER BY date_service, svc_end)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY hvid, product ORDER BY position) AS episode
    FROM ordered
), grouped AS (
    SELECT tumor, hvid, product, episode, min(date_service) AS episode_start,
           arg_min(svc_end, position) AS first_end, arg_max(svc_end, position) AS last_end,
           count(*) AS claim_rows
    FROM numbered
    GROUP BY ALL
)
SELECT tumor, hvid, product, episode_start,
       if(claim_rows > 1, last_end,
          coalesce(lead(first_end) OVER (PARTITION BY hvid, product ORDER BY episode), last_end)
       ) AS episode_end,
       claim_rows
FROM grouped
