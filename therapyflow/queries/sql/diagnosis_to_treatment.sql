-- The wait from diagnosis to the first regimen.
WITH waits AS (
    SELECT p.tumor, p.hvid, year(diagnosis_date)::INT AS diagnosis_year,
           min(regimen_start - diagnosis_date) FILTER (regimen_start >= diagnosis_date) AS wait,
           count(*) FILTER (regimen_start < diagnosis_date) AS earlier_runs
    FROM patient_indication p LEFT JOIN regimen_runs r ON r.hvid = p.hvid AND r.long_enough
    WHERE diagnosis_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT tumor, diagnosis_year, count(*) AS patients, count(wait) AS treated,
       count(*) FILTER (earlier_runs > 0) AS treated_before, avg(wait) AS mean_wait_days,
       median(wait)::DOUBLE AS median_wait_days
FROM waits
GROUP BY 1, 2
