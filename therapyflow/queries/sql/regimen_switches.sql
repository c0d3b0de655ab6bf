-- The flow between consecutive lines.
WITH flows AS (
    SELECT a.tumor, a.first_regimen AS from_regimen, b.first_regimen AS to_regimen,
           count(*) AS switches, count(DISTINCT a.hvid) AS patients,
           median(b.line_start - a.line_end - 1)::DOUBLE AS median_gap_days
    FROM patient_lines a JOIN patient_lines b ON b.hvid = a.hvid AND b.lot = a.lot + 1
    GROUP BY ALL
)
SELECT tumor, from_regimen, to_regimen, switches, patients,
       switches / sum(switches) OVER (PARTITION BY tumor, from_regimen) AS outflow_share,
       switches / sum(switches) OVER (PARTITION BY tumor, to_regimen) AS inflow_share,
       median_gap_days
FROM flows
