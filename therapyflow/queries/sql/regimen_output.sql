-- Treatment days per tumor, regimen, line and start date.
SELECT tumor, regimen, strftime(regimen_start, '%Y-%m') AS yr_mnth, lot, regimen_start, biomarker,
       patient_segment, analog_molecule_name, sum(regimen_days)::BIGINT AS regimen_days
FROM labelled_regimens
GROUP BY ALL
