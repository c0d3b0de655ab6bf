-- National sales divided by treatment days.
SELECT d.* REPLACE (lower(biomarker) AS biomarker, lower(patient_segment) AS patient_segment),
       sum(regimen_days) OVER (PARTITION BY analog, calendar_quarter)::BIGINT AS tot_days,
       regimen_days / tot_days AS prop, tot_sales, coalesce(prop * tot_sales, 0) AS sales
FROM analog_treatment_days d LEFT JOIN brand_sales USING (analog, calendar_quarter)
