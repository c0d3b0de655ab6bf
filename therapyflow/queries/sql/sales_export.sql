-- The labelled rows of the final table, up to the last quarter with national sales.
SELECT analog, analog_molecule_name, regimen, tumor, lot_tag, mono_doublet_triplet,
       calendar_quarter, biomarker, patient_segment, sales, year, route_of_administration,
       class_of_moa, market_share, peak_share
FROM final_sales
WHERE biomarker IS NOT NULL
  AND calendar_quarter <= (SELECT max(calendar_quarter) FROM national_sales)
