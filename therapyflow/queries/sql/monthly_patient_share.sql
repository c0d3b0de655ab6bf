-- Patients and share of patient days per regimen and month.
WITH months AS (
    SELECT tumor, lot_tag, date_trunc('month', day)::DATE AS month_start, regimen,
           count(DISTINCT hvid) AS patients, count(*) AS patient_days
    FROM treated_days
    GROUP BY ALL
)
SELECT *, patient_days / sum(patient_days) OVER (
    PARTITION BY tumor, lot_tag, month_start
) AS day_share
FROM months
