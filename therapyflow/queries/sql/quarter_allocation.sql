-- Each market's fraction of its brand's weighted share in a quarter.
WITH quarters AS (
    SELECT analog_brand_name, analog_molecule_name, mono_doublet_triplet, indication,
           line_of_therapy_approved, patient_segment,
           'Q' || quarter(month_start) || ' ' || year(month_start) AS quarter,
           sum(weighted_share) AS total_share
    FROM monthly_uptake
    JOIN launch_entries
        USING (analog_brand_name, indication, line_of_therapy_approved, patient_segment)
    GROUP BY ALL
)
SELECT *, total_share / nullif(sum(total_share) OVER (PARTITION BY analog_brand_name, quarter), 0)
    AS final_allocation
FROM quarters
