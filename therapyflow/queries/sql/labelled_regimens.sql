-- Runs with the labels for which their regimen is approved in that line.
SELECT l.* EXCLUDE (new_lot_flag), biomarker, patient_segment, analog_molecule_name,
       if(biomarker IS NOT NULL AND patient_segment IS NOT NULL, 'match', 'other') AS match_tag
FROM line_of_therapy l
LEFT JOIN reference_regimens r
    ON r.tumor = l.tumor AND r.regimen = l.regimen AND r.line_of_therapy_approved = l.lot_tag
