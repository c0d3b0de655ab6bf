-- Treatment days per followed brand, booked to the starting quarter.
SELECT b.brand AS analog, year(regimen_start) || ' Q' || quarter(regimen_start) AS calendar_quarter,
       tumor, regimen, CASE WHEN lot = 1 THEN '1L' WHEN lot > 1 THEN '2L+' END AS lot_tag,
       ['Mono', 'Doublet', 'Triplet'][least(len(string_split(regimen, '-')), 3)]
           AS mono_doublet_triplet,
       biomarker, patient_segment, analog_molecule_name,
       sum(regimen_days + 1)::BIGINT AS regimen_days
FROM regimen_output r
JOIN tumor_brands b
    ON b.tumor_group = r.tumor AND list_contains(string_split(regimen, '-'), b.brand)
GROUP BY ALL
