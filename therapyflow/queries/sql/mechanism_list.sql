-- Mechanisms of action from approved regimens and launches, keyed as sales rows are.
SELECT lower(tumor_group) AS tumor, analog_molecule_name, lower(indication) AS biomarker,
       lower(patient_segment) AS patient_segment, line_of_therapy_approved AS lot_tag, class_of_moa
FROM (FROM analogs UNION ALL BY NAME FROM launches)
