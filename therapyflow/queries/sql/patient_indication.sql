-- Patients whose earliest primary diagnosis is of the tumor whose cohort they are in.
SELECT hvid, tumor_group AS tumor, date_service AS diagnosis_date, diagnosis_code
FROM diagnosis_labels
WHERE diagnosis_tumor NOT IN ('', ' ') AND short_description NOT LIKE '%secondary%'
QUALIFY diagnosis_tumor = tumor_group AND 1 = row_number() OVER (
    PARTITION BY hvid, tumor_group
    ORDER BY date_service NULLS FIRST, diagnosis_priority NULLS FIRST,
             diagnosis_code, diagnosis_tumor
)
