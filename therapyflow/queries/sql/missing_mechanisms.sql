-- Labelled sales keys without a mechanism.
SELECT DISTINCT tumor, analog_molecule_name, biomarker, patient_segment, lot_tag
FROM attributed_sales
WHERE class_of_moa IS NULL AND biomarker <> 'multi'
