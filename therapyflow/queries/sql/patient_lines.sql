-- One row per patient and line of therapy.
SELECT tumor, hvid, lot, lot_tag, min(regimen_start) AS line_start,
       arg_max(regimen_start + regimen_days - 1, regimen_start) AS line_end,
       arg_min(regimen, regimen_start) AS first_regimen, count(*) AS runs,
       sum(regimen_days)::BIGINT AS treated_days,
       lead(min(regimen_start)) OVER (PARTITION BY hvid ORDER BY lot) AS next_line_start
FROM line_of_therapy
WHERE lot IS NOT NULL
GROUP BY tumor, hvid, lot, lot_tag
