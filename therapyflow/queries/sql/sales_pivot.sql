-- The filled cells of the sales pivot.
SELECT analog, analog_molecule_name, tumor, lot_tag, mono_doublet_triplet, biomarker,
       patient_segment, route_of_administration, class_of_moa, calendar_quarter,
       avg(sales) AS avg_sales
FROM sales_export
WHERE sales IS NOT NULL
GROUP BY ALL
