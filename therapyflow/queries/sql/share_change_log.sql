-- Every change of an entry, with its latest target and weight.
WITH changes AS (
    SELECT analog_brand_name, indication, line_of_therapy_approved, patient_segment, change_date
    FROM entry_shares
    UNION
    SELECT * EXCLUDE (epi_proportion) FROM epi_proportions
)
SELECT c.*, market_share, uptake_curve, time_to_peak, epi_proportion,
       s.change_date = c.change_date AS share_changed
FROM changes c
ASOF JOIN entry_shares s
    USING (analog_brand_name, indication, line_of_therapy_approved, patient_segment, change_date)
ASOF JOIN epi_proportions p
    USING (analog_brand_name, indication, line_of_therapy_approved, patient_segment, change_date)
