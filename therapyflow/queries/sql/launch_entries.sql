-- The first approval of each brand in each market, with the market's incidence.
SELECT analog_brand_name, indication, line_of_therapy_approved, patient_segment, tumor_group,
       analog_molecule_name, mono_doublet_triplet, efficacy_vs_previous_entrant, approval_date,
       (
           SELECT max(i.incidence)
           FROM incidence i
           WHERE isfinite(i.incidence)
             AND lower(i.tumor_group) = lower(l.tumor_group)
             AND lower(i.indication) = lower(l.indication)
             AND lower(i.line_of_therapy_approved) = lower(l.line_of_therapy_approved)
             AND lower(i.patient_segment) = lower(l.patient_segment)
       ) AS incidence,
       approval_date BETWEEN DATE '1998-01-01' AND DATE '2015-01-01' AS in_window
FROM launches l
WHERE analog_brand_name || indication || line_of_therapy_approved || patient_segment IS NOT NULL
  AND approval_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY analog_brand_name, indication, line_of_therapy_approved, patient_segment
    ORDER BY approval_date, tumor_group NULLS LAST, analog_molecule_name NULLS LAST,
             mono_doublet_triplet NULLS LAST, efficacy_vs_previous_entrant NULLS LAST
)
