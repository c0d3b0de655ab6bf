-- Each patient's stretches of service dates that lie at most a year apart.
WITH dated AS (
    FROM current_claims
    WHERE hvid IS NOT NULL AND year(date_service) >= 1901
      AND strftime(date_service, '%Y%m%d') <= pt_batch_id
), gaps AS (
    SELECT *, date_service - lag(date_service) OVER (PARTITION BY hvid ORDER BY date_service) AS gap
    FROM (SELECT DISTINCT hvid, date_service FROM dated)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 365) OVER (PARTITION BY hvid ORDER BY date_service)::INT
                  AS period_no
    FROM gaps
)
SELECT hvid, period_no, min(date_service) AS period_start, max(date_service) AS period_end,
       count(DISTINCT date_service)::INT AS service_days,
       count(DISTINCT claim_id) FILTER (source = 'MX') AS mx_claims,
       count(DISTINCT claim_id) FILTER (source = 'RX') AS rx_claims,
       (SELECT max(date_service) FROM dated) - max(date_service) <= 365 AS is_open
FROM dated JOIN numbered USING (hvid, date_service)
GROUP BY hvid, period_no
