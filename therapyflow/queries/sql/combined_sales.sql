-- Claim-based and historical sales in one layout.
SELECT 'claims' AS origin, * FROM share_of_days_sales
UNION ALL
SELECT 'history', lower(analog_brand_name), quarter[4:7] || ' ' || quarter[1:2], t.tumor,
       analog_molecule_name, line_of_therapy_approved, mono_doublet_triplet, lower(indication),
       replace(lower(patient_segment), '  ', ' '), replace(analog_molecule_name, '  ', ' '),
       NULL, NULL, NULL, NULL, coalesce(sales_final, 0)
FROM historical_sales h
LEFT JOIN (SELECT DISTINCT lower(tumor_group), lower(indication) FROM analogs) t (tumor, biomarker)
    ON t.biomarker = lower(h.indication)
