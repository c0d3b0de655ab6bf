-- The filled cells of the market share pivot.
SELECT analog, analog_molecule_name, tumor, lot_tag, mono_doublet_triplet, biomarker,
       patient_segment, route_of_administration, class_of_moa, calendar_quarter,
       avg(market_share) AS avg_market_share
FROM sales_export
WHERE market_share IS NOT NULL
GROUP BY ALL
