-- National cents divided by largest remainders: by treatment days, then over indications.
WITH by_days AS (
    SELECT *, abs(national_cents) * regimen_days // tot_days AS whole,
           abs(national_cents) * regimen_days % tot_days AS remainder
    FROM share_of_days_sales JOIN brand_cents USING (analog, calendar_quarter)
), uses AS (
    SELECT analog, calendar_quarter, tumor, regimen, lot_tag, biomarker, national_cents,
           whole + (row_number() OVER (brand ORDER BY remainder DESC, tumor, regimen,
                                                      lot_tag NULLS FIRST)
                    <= abs(national_cents) - sum(whole) OVER brand)::INT AS cents
    FROM by_days
    WINDOW brand AS (PARTITION BY analog, calendar_quarter)
), fractions AS (
    SELECT DISTINCT lower(tumor_group) AS tumor, regimen, line_of_therapy_approved AS lot_tag,
           lower(biomarker) AS listed, split, patient_segment_epi_prevalence
    FROM epi_split
    WHERE split BETWEEN 1e-6 AND 1
), weights AS (
    SELECT tumor, regimen, lot_tag, 'multi' AS biomarker, coalesce(listed, 'multi') AS label,
           sum(round(split * 1e6)::BIGINT) AS millionths
    FROM fractions
    GROUP BY ALL
), by_weight AS (
    SELECT *, coalesce(millionths, 1) AS weight, cents * weight // sum(weight) OVER one AS whole,
           cents * weight % sum(weight) OVER one AS remainder
    FROM uses LEFT JOIN weights USING (tumor, regimen, lot_tag, biomarker)
    WINDOW one AS (PARTITION BY analog, calendar_quarter, tumor, regimen, lot_tag)
)
SELECT analog, calendar_quarter, tumor, regimen, lot_tag, coalesce(label, biomarker) AS biomarker,
       (sign(national_cents) * (whole + (row_number() OVER (one ORDER BY remainder DESC, label)
                                         <= cents - sum(whole) OVER one)::INT))::BIGINT
           AS sales_cents,
       national_cents::BIGINT AS national_cents
FROM by_weight
WINDOW one AS (PARTITION BY analog, calendar_quarter, tumor, regimen, lot_tag)
