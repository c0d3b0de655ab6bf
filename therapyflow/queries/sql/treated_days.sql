-- One row for every day of every long enough run.
SELECT tumor, hvid, regimen, lot_tag, regimen_start + unnest(range(regimen_days))::INT AS day
FROM line_of_therapy
