-- Unmatched regimens ranked by days.
WITH usage AS (
    SELECT tumor, regimen, count(*) AS runs, count(DISTINCT hvid) AS patients,
           sum(regimen_days)::BIGINT AS regimen_days, min(regimen_start) AS first_start
    FROM regimen_match
    WHERE NOT matched
    GROUP BY ALL
)
SELECT usage.*, regimen_days / tumor_days AS day_share,
       row_number() OVER (PARTITION BY tumor ORDER BY regimen_days DESC, regimen)::INT AS day_rank
FROM usage
JOIN (SELECT tumor, sum(regimen_days) AS tumor_days FROM regimen_match GROUP BY 1) USING (tumor)
