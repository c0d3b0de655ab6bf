-- The labels of each approved regimen per tumor and line.
WITH grouped AS (
    SELECT tumor, array_to_string(products, '-') AS regimen, line_of_therapy_approved,
           max(indication) AS indication, max(patient_segment) AS segment,
           max(analog_molecule_name) AS analog_molecule_name,
           count(DISTINCT [indication, patient_segment])
               FILTER (indication IS NOT NULL AND patient_segment IS NOT NULL) AS labels
    FROM approvals
    GROUP BY 1, 2, 3
)
SELECT tumor, regimen, line_of_therapy_approved, if(labels > 1, 'Multi', indication) AS biomarker,
       if(labels > 1, 'Multi', segment) AS patient_segment, analog_molecule_name,
       labels::INT AS label_count
FROM grouped
