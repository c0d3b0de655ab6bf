-- Rows labelled 'multi' divided over their indications.
WITH parts AS (
    SELECT DISTINCT lower(tumor_group) AS tumor, regimen, line_of_therapy_approved AS lot_tag,
           lower(biomarker) AS label, split, patient_segment_epi_prevalence
    FROM epi_split
)
SELECT s.* REPLACE (
    if(isfinite(split), sales * split, sales) AS sales,
    coalesce(label, biomarker) AS biomarker,
    if(patient_segment = 'multi' AND label IS NOT NULL, label, patient_segment) AS patient_segment
)
FROM attributed_sales s
LEFT JOIN parts p
    ON s.biomarker = 'multi' AND p.tumor = s.tumor AND p.regimen = s.regimen
   AND p.lot_tag = s.lot_tag
